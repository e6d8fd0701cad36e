-- Skill rows with cleaned labels; a blank skill is null.
SELECT * REPLACE (
    nullif(lower(trim(skill, ' ')), '') AS skill,
    coalesce(nullif(lower(trim(category, ' ')), ''), 'uncategorized') AS category,
    coalesce(nullif(lower(trim(importance_level, ' ')), ''), 'unknown') AS importance_level,
    coalesce(nullif(lower(trim(proficiency_level, ' ')), ''), 'unknown') AS proficiency_level
)
FROM job_skills
