WITH marked AS (
    SELECT *, content_hash IS DISTINCT FROM lag(content_hash)
                  OVER (PARTITION BY source_name, job_id ORDER BY ingested_at, row_id) AS opens
    FROM raw_jobs
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY source_name, job_id ORDER BY ingested_at, row_id)::INT AS version_no
    FROM marked
), versions AS (
    SELECT source_name, job_id, version_no, content_hash, max(row_id) FILTER (opens) AS first_row_id,
           max(title) FILTER (opens) AS title, count(*) AS copies, min(ingested_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY source_name, job_id ORDER BY version_no) AS valid_to FROM versions
