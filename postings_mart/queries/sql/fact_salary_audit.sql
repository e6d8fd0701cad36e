WITH active AS (
    SELECT t.source_name, t.job_id, a.*, (a.salary_min + a.salary_max) / 2 AS salary_average
    FROM {{transformed_rows}} t SEMI JOIN {{current_landing}} USING (row_id) JOIN {{annual_salary}} a USING (row_id)
    WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
), staged_jobs AS (SELECT * FROM active)
SELECT source_name, job_id, salary_type, base_min AS salary_min_old, base_max AS salary_max_old,
       (base_min + base_max) / 2 AS salary_average_old, salary_min, salary_max, salary_average, salaryband_key,
       band_label
FROM active LEFT JOIN {{dim_salaryband}} ON salary_average BETWEEN band_start AND band_end
