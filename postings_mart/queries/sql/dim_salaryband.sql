WITH starts AS (
    SELECT DISTINCT least(floor((greatest(salary_min, 0) + greatest(salary_max, 0)) / 20000) * 10000, 540000)::INT
               AS band_start
    FROM staged_jobs
)
SELECT row_number() OVER (ORDER BY band_start) AS salaryband_key, band_start, band_start + 9999 AS band_end,
       '£' || band_start || '–£' || band_end AS band_label, salaryband_key AS sort_order
FROM starts
