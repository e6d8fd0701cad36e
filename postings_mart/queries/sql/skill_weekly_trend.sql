WITH dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(posted_at)))::DATE AS week_start,
           count(*) OVER (PARTITION BY week_start) AS week_jobs
    FROM {{current_jobs}}
    WHERE posted_at IS NOT NULL
), weekly AS (
    SELECT skill, week_start, count(*) AS jobs, count(*) / max(week_jobs) AS week_share
    FROM dated JOIN {{asked_skills}} USING (source_name, job_id)
    GROUP BY ALL
)
SELECT weekly.*, coalesce(earlier.jobs, 0) AS previous_jobs, weekly.jobs - previous_jobs AS job_change
FROM weekly LEFT JOIN weekly earlier ON earlier.skill = weekly.skill AND earlier.week_start = weekly.week_start - 7
