SELECT staging_id, source_name, job_id, job_title, expires_at,
       (SELECT count(*) FROM staged_jobs) - count(*) OVER () AS deleted_rows
FROM staged_jobs
WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
