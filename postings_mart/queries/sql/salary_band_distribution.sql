WITH bands AS (SELECT salaryband_key, band_label FROM {{dim_salaryband}} UNION ALL SELECT 0, 'unbanded')
SELECT b.salaryband_key, band_label, count(staging_id) AS postings,
       count(staging_id) / (SELECT nullif(count(*), 0) FROM staged_jobs) AS posting_share,
       avg(apps_per_day) AS mean_apps_per_day
FROM bands b LEFT JOIN {{fact_jobs}} f ON b.salaryband_key = coalesce(f.salaryband_key, 0)
GROUP BY b.salaryband_key, band_label
