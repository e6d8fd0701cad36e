WITH staged AS (
    SELECT row_id FROM {{landed_texts}} SEMI JOIN {{current_landing}} USING (row_id)
    WHERE description IS NOT NULL AND {{title_verdict}} = 'kept'
), updates AS (
    SELECT * FROM {{skill_extraction}} SEMI JOIN staged USING (row_id)
), stored AS (
    SELECT * FROM job_skills QUALIFY skill_row_id = max(skill_row_id) OVER (PARTITION BY source_name, job_id, skill)
)
SELECT source_name, job_id, skill, coalesce(u.category, s.category) AS category, matched_pattern,
       if(row_id IS NULL, extracted_at, TIMESTAMPTZ '2026-03-15 00:00:00+00') AS extracted_at,
       CASE WHEN row_id IS NULL THEN 'kept' WHEN skill_row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM updates u FULL JOIN stored s USING (source_name, job_id, skill)
