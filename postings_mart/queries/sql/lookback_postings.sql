SELECT page_id, pos, run_id, job_id, posted_at, coalesce(posted_by_days, 1) AS lookback_days
FROM {{fetched}} JOIN {{posting_dates}} USING (page_id, pos) JOIN fetch_runs USING (run_id)
WHERE lookback_days <= 0 OR floor(epoch(started_at) / 86400) - floor(epoch(posted_at) / 86400) <= lookback_days
