-- The current staged row of each job, with the labels and pay that the market reports use.
SELECT *,
       coalesce(nullif(lower(trim(job_role_category, ' ')), ''), 'unknown') AS role,
       nullif(lower(trim(location_name, ' ')), '') AS cleaned_place,
       CASE WHEN salary_min > 0 AND salary_max > 0 THEN (salary_min + salary_max) / 2 END AS pay
FROM staged_jobs
QUALIFY staging_id = max(staging_id) OVER (PARTITION BY source_name, job_id)
