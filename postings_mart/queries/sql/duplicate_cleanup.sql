SELECT table_name, last_id AS kept_id, source_name, job_id, skill, copies - 1 AS removed_rows FROM {{key_copies}}
