-- Staging after an upsert. New rows may get any unused id, so theirs is null here.
WITH updates AS {{staging_rebuild}}, stored AS (
    SELECT * REPLACE (salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max)
    FROM staged_jobs
    QUALIFY staging_id = max(staging_id) OVER (PARTITION BY source_name, job_id)
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN updates USING (source_name, job_id)
UNION ALL BY NAME
SELECT s.staging_id, u.* REPLACE (coalesce(s.ingested_at, u.ingested_at) AS ingested_at),
       if(s.staging_id IS NULL, 'inserted', 'updated') AS action
FROM updates u LEFT JOIN stored s USING (source_name, job_id)
