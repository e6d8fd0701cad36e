-- All the pay values behind the estimated quantiles.
SELECT coalesce(nullif(lower(trim(job_role_category, ' ')), ''), 'unknown') AS role,
       coalesce(nullif(lower(trim(work_location_type, ' ')), ''), 'unknown') AS work_mode,
       list_sort(list((salary_min + salary_max) / 2)) AS pay
FROM staged_jobs
WHERE salary_min > 0 AND salary_max > 0
GROUP BY ALL
