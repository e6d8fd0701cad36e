SELECT row_number() OVER (ORDER BY skill) AS skill_key, skill AS skill_name, md5(skill) AS skill_id
FROM (SELECT DISTINCT skill FROM {{asked_skills}})
