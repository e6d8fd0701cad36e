SELECT page_id, pos, run_id, source_name, fetched_at, job_id, posting ->> 'jobTitle' AS job_title
FROM {{fetched}}
