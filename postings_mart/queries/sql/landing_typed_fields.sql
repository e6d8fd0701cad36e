SELECT * EXCLUDE (has_text) FROM {{typed_values}} WHERE has_text
