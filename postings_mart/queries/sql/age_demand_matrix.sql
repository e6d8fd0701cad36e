WITH cells AS (
    SELECT (cell // 5 + 1)::INT AS ageband_key, (cell % 5 + 1)::INT AS demandband_key FROM range(25) t (cell)
)
SELECT ageband_key, demandband_key,
       ['0–3 days', '4–7 days', '8–14 days', '15–30 days', '31+ days'][ageband_key] AS ageband_label,
       ['0-12', '13-24', '25-41', '42-77', '78+'][demandband_key] AS demand_range,
       ['Very Low', 'Low', 'Moderate', 'High', 'Very High'][demandband_key] AS demand_label,
       count(staging_id) AS postings, avg(apps_per_day) AS mean_apps_per_day
FROM cells LEFT JOIN {{job_measures}} USING (ageband_key, demandband_key)
GROUP BY ageband_key, demandband_key
