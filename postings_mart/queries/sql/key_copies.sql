-- Every key of the three layers, with its number of rows and its greatest id.
SELECT table_name, source_name, job_id, skill, count(*) AS copies, max(id) AS last_id
FROM (
    SELECT 'raw_jobs' AS table_name, source_name, job_id, NULL::VARCHAR AS skill, row_id AS id FROM raw_jobs
    UNION ALL SELECT 'staged_jobs', source_name, job_id, NULL, staging_id FROM staged_jobs
    UNION ALL SELECT 'job_skills', source_name, job_id, skill, skill_row_id FROM job_skills
)
GROUP BY ALL
