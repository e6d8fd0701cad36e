SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY copies DESC, source_name, job_id, skill) AS place,
       source_name, job_id, skill, copies
FROM {{key_copies}}
WHERE copies > 1
