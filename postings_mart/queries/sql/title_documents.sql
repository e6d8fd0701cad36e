SELECT * FROM (
    SELECT staging_id AS id, job_title AS title, true AS relevant, ingested_at FROM staged_jobs
    UNION ALL SELECT title_id, title, false, NULL FROM rejected_titles
)
WHERE title IS NOT NULL
