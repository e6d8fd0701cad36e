WITH sides AS (
    SELECT 'stored' AS side, * FROM {{current_jobs}}
    UNION ALL BY NAME
    SELECT 'derived' AS side, * FROM {{staging_rebuild}}
), labels AS (
    SELECT * FROM (
        SELECT side, source_name, job_id, work_location_type, seniority_level, job_role_category, contract_type,
               full_time::VARCHAR AS full_time, part_time::VARCHAR AS part_time, salary_type
        FROM sides
    ) UNPIVOT INCLUDE NULLS (text FOR label IN (
        work_location_type, seniority_level, job_role_category, contract_type, full_time, part_time, salary_type
    ))
)
SELECT label, nullif(lower(trim(s.text, ' ')), '') AS stored, nullif(lower(trim(d.text, ' ')), '') AS derived,
       count(*) AS jobs
FROM labels s JOIN labels d USING (source_name, job_id, label)
WHERE s.side = 'stored' AND d.side = 'derived' AND stored IS DISTINCT FROM derived
GROUP BY ALL
