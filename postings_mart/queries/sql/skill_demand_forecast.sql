WITH history AS (
    SELECT skill, (week_start - DATE '2025-12-15') // 7 AS week_no, jobs
    FROM {{skill_weekly_trend}}
    WHERE week_start BETWEEN DATE '2025-12-15' AND DATE '2026-03-02'
), lines AS (
    SELECT skill, sum(jobs)::BIGINT AS history_jobs, regr_slope(coalesce(jobs, 0), week_no) AS slope,
           regr_intercept(coalesce(jobs, 0), week_no) AS intercept
    FROM (SELECT DISTINCT skill, unnest(range(12)) AS week_no FROM history) LEFT JOIN history USING (skill, week_no)
    GROUP BY skill
)
SELECT skill, DATE '2025-12-15' + 7 * week_no AS week_start, history_jobs, round(slope, 6) AS weekly_slope,
       round(greatest(intercept + slope * week_no, 0), 6) AS forecast_jobs
FROM (SELECT *, unnest([12, 13, 14, 15]) AS week_no FROM lines)
