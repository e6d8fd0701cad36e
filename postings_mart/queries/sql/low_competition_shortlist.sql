SELECT staging_id, role,
       row_number() OVER (PARTITION BY role ORDER BY salary_average DESC NULLS LAST, applications, staging_id) AS place,
       job_title, salary_average, applications, days_to_expiry
FROM {{current_jobs}} JOIN {{job_measures}} USING (staging_id)
WHERE applications BETWEEN 0 AND 24 AND expires_date BETWEEN DATE '2026-03-15' AND DATE '2026-03-18'
