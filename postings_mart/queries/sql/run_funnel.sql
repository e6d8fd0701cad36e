WITH kept AS {{page_window}}, postings AS (
    SELECT * REPLACE (posting ->> 'jobTitle' AS title), verdict IN ('no_id', 'admitted') AS passes,
           verdict = 'admitted' AND row_number() OVER (
               PARTITION BY run_id, source_name, job_id, verdict ORDER BY fetched_at DESC, page_id DESC, pos DESC
           ) = 1 AS lands
    FROM {{shaped_postings}} SEMI JOIN kept USING (page_id)
)
SELECT r.run_id,
       (SELECT count(*) FROM kept WHERE kept.run_id = r.run_id) AS pages,
       count(verdict) AS fetched,
       count(*) FILTER (verdict != 'title') AS title_kept,
       count(*) FILTER (verdict NOT IN ('title', 'expired')) AS active,
       count(*) FILTER (passes) AS not_blocked,
       count(*) FILTER (passes AND outcome = 'enriched') AS enriched,
       count(*) FILTER (passes AND outcome = 'no_detail') AS enrich_failed,
       count(*) FILTER (lands) AS landed,
       count(*) FILTER (lands AND job_description IS NOT NULL AND {{title_verdict}} = 'kept') AS staged
FROM fetch_runs r LEFT JOIN postings p ON r.run_id = p.run_id
GROUP BY r.run_id
