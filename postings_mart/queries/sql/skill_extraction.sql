SELECT DISTINCT row_id, skill, source_name, job_id, category FROM {{term_mentions}}
