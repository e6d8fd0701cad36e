WITH landed AS {{current_landing}}, stored AS (
    SELECT * FROM job_skills QUALIFY skill_row_id = max(skill_row_id) OVER (PARTITION BY source_name, job_id, skill)
)
SELECT skill_row_id, source_name, job_id, skill, extracted_at,
       if(skill IN (SELECT skill FROM {{skill_dictionary}} WHERE usable), 'left_text', 'not_in_dictionary') AS reason
FROM stored JOIN landed USING (source_name, job_id) ANTI JOIN {{skill_extraction}} USING (row_id, skill)
