SELECT row_number() OVER (ORDER BY is_new, employer_id, employer_name) AS employer_key, *
FROM (
    SELECT employer_id, employer_name, min(ingested_at) >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AS is_new
    FROM staged_jobs
    GROUP BY ALL
)
WHERE employer_id IS NOT NULL AND employer_name IS NOT NULL
