SELECT page_id, pos, run_id, page_no, source_name, job_id, posting ->> 'jobTitle' AS job_title, total_results
FROM {{fetched}}
