WITH placed AS (SELECT *, coalesce(cleaned_place, 'unknown') AS place FROM {{current_jobs}}), leaders AS (
    SELECT place, list(skill ORDER BY jobs DESC, skill)[:3] AS skills
    FROM (
        SELECT place, skill, count(*) AS jobs FROM placed JOIN {{asked_skills}} USING (source_name, job_id) GROUP BY ALL
    )
    GROUP BY place
)
SELECT place, count(*) AS jobs, count(DISTINCT employer_id) AS employers,
       count(*) FILTER (lower(trim(work_location_type, ' ')) IN ('remote', 'hybrid')) / count(*) AS flexible_share,
       coalesce(skills, []) AS top_skills
FROM placed LEFT JOIN leaders USING (place)
GROUP BY place, skills
