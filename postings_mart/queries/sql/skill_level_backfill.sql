WITH levels AS (
    SELECT source_name, job_id, lower(trim(i.skill, ' ')) AS name,
           arg_min(importance_level, list_position(
               ['essential', 'preferred', 'nice_to_have', 'unknown'], importance_level)) AS importance,
           arg_min(proficiency_level, list_position(
               ['expert', 'senior', 'intermediate', 'basic', 'unknown'], proficiency_level)) AS proficiency
    FROM {{skill_importance}} i
    JOIN {{skill_proficiency}} USING (row_id, term)
    JOIN {{current_landing}} USING (row_id)
    GROUP BY ALL
)
SELECT skill_row_id, source_name, job_id, skill, category, extracted_at,
       coalesce(importance, importance_level) AS importance_level,
       coalesce(proficiency, proficiency_level) AS proficiency_level,
       if(importance IS NULL, 'kept', 'rated') AS action
FROM (SELECT *, lower(trim(skill, ' ')) AS name FROM job_skills) LEFT JOIN levels USING (source_name, job_id, name)
