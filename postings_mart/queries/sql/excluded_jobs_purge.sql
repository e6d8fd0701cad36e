WITH stored AS (
    SELECT source_name, job_id, count(row_id) AS landed, count(staging_id) AS staged, count(skill_row_id) AS skills
    FROM (
        SELECT source_name, job_id, row_id FROM raw_jobs
        UNION ALL BY NAME SELECT source_name, job_id, staging_id FROM staged_jobs
        UNION ALL BY NAME SELECT source_name, job_id, skill_row_id FROM job_skills
    )
    GROUP BY ALL
), titles AS (
    SELECT source_name, job_id, job_title AS title
    FROM staged_jobs
    QUALIFY staging_id = max(staging_id) OVER (PARTITION BY source_name, job_id)
), verdicts AS (
    SELECT *, CASE WHEN job_id IN (SELECT job_id FROM blocked_jobs) THEN 'blocked'
                   WHEN staged > 0 AND {{title_verdict}} != 'kept' THEN 'title' ELSE 'kept' END AS verdict
    FROM stored LEFT JOIN titles USING (source_name, job_id)
)
SELECT source_name, job_id, verdict,
       if(verdict = 'blocked', 0, landed) AS landing_rows,
       if(verdict = 'kept', staged, 0) AS staged_rows,
       if(verdict = 'kept', skills, 0) AS skill_rows,
       landed + staged + skills - landing_rows - staged_rows - skill_rows AS removed_rows
FROM verdicts
