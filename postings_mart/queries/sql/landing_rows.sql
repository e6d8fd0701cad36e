SELECT source_name, job_id, page_id, pos, title, employer, location_name, posted_at, expires_at, date_modified,
       count(*) OVER (PARTITION BY source_name, job_id) AS occurrences
FROM {{shaped_postings}}
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name, job_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
