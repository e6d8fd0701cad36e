-- Every landing row with every usable term that its description holds.
SELECT *, regexp_escape(needle) AS literal
FROM (SELECT row_id, source_name, job_id, lower(description) AS text FROM {{landed_texts}})
JOIN (SELECT *, lower(term) AS needle FROM {{skill_dictionary}} WHERE usable) ON {{term_occurs}}
