WITH asked AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS jobs, count(DISTINCT (source_name, job_id)) OVER () AS all_jobs
    FROM {{asked_skills}}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs_both, a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * a.all_jobs / (a.jobs * b.jobs) AS lift
FROM asked a JOIN asked b USING (source_name, job_id)
WHERE a.skill < b.skill
GROUP BY a.skill, b.skill, a.jobs, b.jobs, a.all_jobs
