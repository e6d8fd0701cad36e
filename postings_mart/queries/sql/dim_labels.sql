WITH jobs AS {{labelled_jobs}}, skills AS {{labelled_skills}}, members AS (
    SELECT 'dim_source' AS dimension, source_name AS label FROM jobs
    UNION SELECT 'dim_seniority', seniority_label FROM jobs
    UNION SELECT 'dim_salarytype', salary_type FROM jobs
    UNION SELECT 'dim_skill_importance', importance_level FROM skills
    UNION SELECT 'dim_skill_proficiency', proficiency_level FROM skills
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY label) AS label_key FROM members WHERE label IS NOT NULL
