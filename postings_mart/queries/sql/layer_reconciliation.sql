SELECT source_name, job_id,
       sum(if(table_name = 'raw_jobs', copies, 0))::BIGINT AS landing_rows,
       sum(if(table_name = 'staged_jobs', copies, 0))::BIGINT AS staged_rows,
       sum(if(table_name = 'job_skills', copies, 0))::BIGINT AS skill_rows,
       CASE WHEN staged_rows = 0 THEN if(skill_rows > 0, 'orphan_skills', 'not_staged')
            WHEN landing_rows = 0 THEN 'not_landed' WHEN skill_rows = 0 THEN 'no_skills' ELSE 'complete' END AS finding
FROM {{key_copies}}
GROUP BY source_name, job_id
