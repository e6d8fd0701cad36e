SELECT job_id, job_title, job_description FROM staged_jobs
