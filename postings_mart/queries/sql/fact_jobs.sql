WITH members AS {{dim_labels}}, jobs AS (
    SELECT *, md5(lower(trim(location_name, ' ')) || '|' || lower(trim(work_location_type, ' '))) AS location_id
    FROM {{labelled_jobs}} JOIN {{job_measures}} USING (staging_id)
)
SELECT job_id, job_title, job_url, employer_id, location_id, source_name, seniority_label, contract_type,
       working_pattern, salary_type,
       (SELECT min(employer_key) FROM {{dim_employer}} d WHERE d.employer_id = j.employer_id) AS employer_key,
       (SELECT min(location_key) FROM {{dim_location}} d WHERE d.location_id = j.location_id) AS location_key,
       (SELECT label_key FROM members WHERE dimension = 'dim_source' AND label = source_name) AS source_key,
       (SELECT label_key FROM members WHERE dimension = 'dim_seniority' AND label = seniority_label) AS seniority_key,
       (SELECT contract_key FROM {{dim_contract}} d
        WHERE d.contract_type = j.contract_type AND d.working_pattern = j.working_pattern) AS contract_key,
       (SELECT label_key FROM members WHERE dimension = 'dim_salarytype' AND label = salary_type) AS salarytype_key,
       (SELECT salaryband_key FROM {{dim_salaryband}} WHERE salary_average BETWEEN band_start AND band_end)
           AS salaryband_key,
       ageband_key, demandband_key, salary_min::DOUBLE AS salary_min, salary_max::DOUBLE AS salary_max, salary_average,
       applications, apps_per_day, days_open, days_to_expiry, is_active, is_ending_soon, is_low_competition_ending_soon,
       posted_date, expires_date, ingested_at, updated_at, staging_id, employer_name, location_name,
       work_location_type, job_description
FROM jobs j
