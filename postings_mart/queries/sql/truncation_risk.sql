WITH sources AS (
    SELECT source_name, count(*) AS total, count(*) FILTER (len(job_description) = 453) AS stuck_at_453
    FROM staged_jobs
    GROUP BY ALL
), lengths AS (
    SELECT source_name, len(job_description)::INT AS text_length, count(*) AS postings
    FROM staged_jobs
    WHERE job_description IS NOT NULL
    GROUP BY ALL
    HAVING postings > 5
)
SELECT source_name, text_length, postings,
       row_number() OVER (PARTITION BY source_name ORDER BY postings DESC, text_length)::INT AS place,
       text_length IN (450, 453, 500, 1000, 2000, 3000, 5000) AND postings > 0.05 * total AS suspicious, stuck_at_453
FROM lengths JOIN sources USING (source_name)
QUALIFY place <= 10
