WITH training AS (SELECT 0 AS model, * FROM {{title_documents}})
SELECT * EXCLUDE (model), (SELECT avg(relevant::INT) FROM training) AS prior_relevant FROM {{fitted_models}}
