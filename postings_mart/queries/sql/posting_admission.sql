SELECT page_id, pos, source_name, job_id,
       CASE WHEN {{title_verdict}} != 'kept' THEN 'title'
            WHEN expires_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' THEN 'expired'
            WHEN job_id IN (SELECT job_id FROM blocked_jobs) THEN 'blocked'
            WHEN job_id IS NULL THEN 'no_id' ELSE 'admitted' END AS verdict
FROM {{fetched}} JOIN {{posting_dates}} USING (page_id, pos)
