SELECT staging_id, (salary_min + salary_max) / 2 AS salary_average,
       make_timestamp(epoch_us(posted_at))::DATE AS posted_date,
       make_timestamp(epoch_us(expires_at))::DATE AS expires_date,
       greatest(DATE '2026-03-15' - posted_date, 0)::INT AS days_open,
       (expires_date - DATE '2026-03-15')::INT AS days_to_expiry,
       days_to_expiry >= 0 AS is_active, days_to_expiry BETWEEN 0 AND 3 AS is_ending_soon,
       applications / greatest(days_open, 1) AS apps_per_day,
       CASE WHEN days_open <= 3 THEN 1 WHEN days_open <= 7 THEN 2 WHEN days_open <= 14 THEN 3
            WHEN days_open <= 30 THEN 4 WHEN days_open <= 9999 THEN 5 END AS ageband_key,
       CASE WHEN applications >= 78 THEN 5 WHEN applications >= 42 THEN 4 WHEN applications >= 25 THEN 3
            WHEN applications >= 13 THEN 2 WHEN applications >= 0 THEN 1 END AS demandband_key,
       is_ending_soon AND demandband_key <= 2 AS is_low_competition_ending_soon
FROM staged_jobs
