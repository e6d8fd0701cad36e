WITH paid AS (SELECT * FROM {{current_jobs}} WHERE pay <= 549999), asked AS (
    SELECT role, skill, staging_id, true AS has_skill FROM paid JOIN {{asked_skills}} USING (source_name, job_id)
)
SELECT role, skill, count(has_skill) AS jobs_with, avg(pay) FILTER (has_skill) AS mean_pay_with,
       count(*) - count(has_skill) AS jobs_without, avg(pay) FILTER (has_skill IS NULL) AS mean_pay_without,
       mean_pay_with / mean_pay_without AS pay_ratio
FROM (SELECT DISTINCT role, skill FROM asked) JOIN paid USING (role) LEFT JOIN asked USING (role, skill, staging_id)
GROUP BY role, skill
