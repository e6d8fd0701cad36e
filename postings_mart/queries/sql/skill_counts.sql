WITH staged AS {{current_jobs}}
SELECT skill, count(DISTINCT staging_id) AS jobs,
       count(DISTINCT staging_id) / (SELECT count(*) FROM staged) AS job_share,
       count(DISTINCT staging_id) FILTER (importance_level = 'essential') AS essential_jobs,
       rank() OVER (ORDER BY count(DISTINCT staging_id) DESC) AS demand_rank
FROM staged JOIN {{labelled_skills}} USING (source_name, job_id)
WHERE skill IS NOT NULL
GROUP BY skill
