SELECT source_name, job_id, nullif(lower(trim(posting ->> 'salaryType', ' ')), '') AS board_period,
       salary_type, basis, salary_min,
       base_min * CASE board_period WHEN 'per hour' THEN 1950 WHEN 'per day' THEN 260 WHEN 'per week' THEN 52 ELSE 1 END
           AS board_salary_min
FROM {{landed_texts}}
SEMI JOIN {{current_landing}} USING (row_id)
JOIN {{annual_salary}} USING (row_id)
JOIN (SELECT row_id, basis FROM {{pay_period}}) USING (row_id)
WHERE description IS NOT NULL AND {{title_verdict}} = 'kept' AND salary_type != board_period
