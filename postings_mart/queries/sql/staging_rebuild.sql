SELECT * EXCLUDE (row_id) FROM {{transformed_rows}} SEMI JOIN {{current_landing}} USING (row_id)
