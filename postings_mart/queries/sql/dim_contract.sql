SELECT row_number() OVER (ORDER BY contract_type NULLS LAST, working_pattern) AS contract_key, *
FROM (SELECT DISTINCT contract_type, working_pattern FROM {{labelled_jobs}})
