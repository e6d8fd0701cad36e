WITH admitted AS (
    SELECT * FROM {{shaped_postings}} SEMI JOIN {{page_window}} USING (page_id) JOIN fetch_runs USING (run_id)
    WHERE verdict != 'title' AND coalesce(expires_at >= started_at, true)
      AND job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM blocked_jobs)
)
SELECT source_name, job_id, first_value(run_id) OVER (job ORDER BY started_at, run_id) AS first_run_id,
       run_id AS last_run_id, count(DISTINCT run_id) OVER job AS runs,
       title, expires_at, job_description, started_at AS ingested_at
FROM admitted
WINDOW job AS (PARTITION BY source_name, job_id)
QUALIFY row_number() OVER (job ORDER BY started_at DESC, run_id DESC, fetched_at DESC, page_id DESC, pos DESC) = 1
