SELECT * FROM raw_jobs QUALIFY row_id = max(row_id) OVER (PARTITION BY source_name, job_id)
