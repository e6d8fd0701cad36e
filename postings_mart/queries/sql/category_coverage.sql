WITH staged AS {{current_jobs}}
SELECT category, count(DISTINCT staging_id) AS jobs, count(DISTINCT skill) AS skills,
       count(DISTINCT staging_id) / (SELECT count(*) FROM staged) AS coverage
FROM staged JOIN {{labelled_skills}} USING (source_name, job_id)
WHERE skill IS NOT NULL
GROUP BY category
