-- Every landing row that can be staged, current or not, as a staged row.
WITH texts AS {{landed_texts}}, places AS (SELECT row_id, posting ->> 'locationName' AS text FROM texts)
SELECT row_id, source_name, job_id, title AS job_title, posting ->> 'employerName' AS employer_name, employer_id,
       standard_name AS location_name, salary_min, salary_max, posting ->> 'jobUrl' AS job_url, applications,
       description AS job_description, posted_at, expires_at, ingested_at,
       TIMESTAMPTZ '2026-03-15 00:00:00+00' AS updated_at,
       work_location_type, seniority_level, job_role_category, contract_type, e.full_time, e.part_time, salary_type
FROM texts
JOIN (SELECT row_id, posted_at, expires_at, ingested_at FROM raw_jobs) USING (row_id)
JOIN {{typed_values}} USING (row_id)
JOIN {{standard_places}} USING (row_id)
JOIN {{annual_salary}} USING (row_id)
JOIN {{work_mode}} USING (row_id)
JOIN {{seniority_level}} USING (row_id)
JOIN {{role_category}} USING (row_id)
JOIN {{employment_terms}} e USING (row_id)
WHERE description IS NOT NULL AND {{title_verdict}} = 'kept'
