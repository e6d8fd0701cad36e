WITH loaded AS (
    SELECT source_name, job_id, page_id, title, employer, location_name, posted_at, expires_at, job_description
    FROM {{shaped_postings}}
    WHERE verdict = 'admitted'
    QUALIFY row_number() OVER (PARTITION BY source_name, job_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT source_name, job_id, NULL, title, employer, location_name, posted_at, expires_at,
       {{landed_json}} ->> 'jobDescription'
FROM {{current_landing}} ANTI JOIN loaded USING (source_name, job_id)
