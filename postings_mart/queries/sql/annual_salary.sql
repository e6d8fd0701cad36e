WITH quoted AS (
    SELECT row_id, salary_type,
           coalesce(minimum_salary, salary_min) AS base_min, coalesce(maximum_salary, salary_max) AS base_max,
           CASE salary_type WHEN 'per hour' THEN 1950 WHEN 'per day' THEN 260 WHEN 'per week' THEN 52 ELSE 1 END
               AS factor
    FROM {{typed_values}} JOIN {{salary_from_text}} USING (row_id) JOIN {{pay_period}} USING (row_id)
)
SELECT * EXCLUDE (factor), base_min * factor AS salary_min, base_max * factor AS salary_max FROM quoted
