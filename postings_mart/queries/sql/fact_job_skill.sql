WITH members AS {{dim_labels}}
SELECT source_name, job_id, skill_key, i.label_key AS importance_key, p.label_key AS proficiency_key, extracted_at
FROM {{labelled_skills}}
JOIN {{dim_skill}} ON skill = skill_name
JOIN members i ON i.dimension = 'dim_skill_importance' AND i.label = importance_level
JOIN members p ON p.dimension = 'dim_skill_proficiency' AND p.label = proficiency_level
QUALIFY skill_row_id = max(skill_row_id) OVER (PARTITION BY source_name, job_id, skill)
