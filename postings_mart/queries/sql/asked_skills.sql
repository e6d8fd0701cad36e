SELECT DISTINCT source_name, job_id, skill FROM {{labelled_skills}} WHERE skill IS NOT NULL
