WITH versions AS {{transformed_rows}}, winners AS (
    SELECT * FROM versions QUALIFY row_id = max(row_id) OVER (PARTITION BY source_name, job_id)
), skills AS (
    SELECT source_name, job_id, count(DISTINCT skill) AS found
    FROM {{skill_extraction}} SEMI JOIN versions USING (row_id)
    GROUP BY ALL
)
SELECT source_name, job_id, row_id, job_title, location_name, salary_min, salary_max, salary_type, work_location_type,
       seniority_level, job_role_category, contract_type, expires_at, coalesce(found, 0) AS skill_rows
FROM winners LEFT JOIN skills USING (source_name, job_id)
WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
