-- Staged rows with their labels as the star schema spells them.
SELECT * REPLACE (
           coalesce(nullif(lower(trim(source_name, ' ')), ''), 'board_a') AS source_name,
           nullif(lower(trim(contract_type, ' ')), '') AS contract_type,
           nullif(lower(trim(salary_type, ' ')), '') AS salary_type
       ),
       nullif(lower(trim(seniority_level, ' ')), '') AS seniority_label,
       CASE WHEN full_time AND part_time THEN 'full & part-time' WHEN full_time THEN 'full-time'
            WHEN part_time THEN 'part-time' ELSE 'unspecified' END AS working_pattern
FROM staged_jobs
