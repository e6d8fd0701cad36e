SELECT DISTINCT job_id, skill_key
FROM {{asked_skills}} JOIN {{dim_skill}} ON skill = skill_name
WHERE job_id IN (SELECT job_id FROM staged_jobs)
