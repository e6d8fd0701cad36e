WITH sources AS (
    SELECT source_name, max(copies) > 1 AS cleanup_recommended FROM {{key_copies}} GROUP BY ALL
), texts AS (
    SELECT source_name, count(staging_id) AS total_jobs, count(*) FILTER (len(job_description) > 450) AS enriched_jobs,
           count(staging_id) FILTER (coalesce(job_description, '') = '') AS missing_descriptions,
           100 * enriched_jobs / nullif(total_jobs, 0) AS enrichment_pct
    FROM sources LEFT JOIN staged_jobs USING (source_name)
    GROUP BY source_name
), skills AS (
    SELECT source_name, count(DISTINCT skill) AS unique_skills, count(DISTINCT job_id) AS jobs_with_skills,
           count(skill_row_id) AS skill_matches
    FROM sources LEFT JOIN job_skills USING (source_name)
    GROUP BY source_name
)
SELECT texts.*, skills.* EXCLUDE (source_name),
       source_name IN (SELECT source_name FROM {{truncation_risk}} WHERE suspicious) AS truncation_warning,
       cleanup_recommended
FROM sources JOIN texts USING (source_name) JOIN skills USING (source_name)
