SELECT coalesce(j.role, 'ALL') AS role, coalesce(level, 'ALL') AS seniority, count(*) AS jobs, count(pay) AS paid_jobs,
       avg(pay) AS mean_pay, median(pay) AS median_pay
FROM (SELECT *, coalesce(nullif(lower(trim(seniority_level, ' ')), ''), 'unknown') AS level FROM {{current_jobs}}) j
GROUP BY CUBE (j.role, level)
