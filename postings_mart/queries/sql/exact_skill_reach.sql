-- The true counts that the sketches estimate.
SELECT coalesce(s.skill, 'ALL') AS skill, count(DISTINCT skill_row_id) AS skill_rows,
       count(DISTINCT (source_name, job_id)) AS jobs, count(DISTINCT employer_id) AS employers
FROM {{labelled_skills}} s LEFT JOIN staged_jobs USING (source_name, job_id)
WHERE s.skill IS NOT NULL
GROUP BY ROLLUP (s.skill)
