-- Staging after a whole daily run, in which the loaded landing table takes the place of raw_jobs.
WITH landed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY source_name, job_id) AS row_id, * FROM {{loaded_landing}}
)
SELECT * FROM (
    WITH raw_jobs AS (SELECT * FROM landed)
    SELECT staged.* EXCLUDE (action), coalesce(skill_rows, 0) AS skill_rows
    FROM {{merged_staging}} staged
    LEFT JOIN (SELECT source_name, job_id, count(*) AS skill_rows FROM {{job_skills_upsert}} GROUP BY ALL)
        USING (source_name, job_id)
    WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
