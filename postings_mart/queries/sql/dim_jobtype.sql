WITH typed AS (
    SELECT CASE WHEN job_title ILIKE '%data engineer%' THEN 'data engineering'
                WHEN job_title ILIKE '%machine learning%' OR job_title ILIKE '%ml%' THEN 'ml/ai'
                WHEN job_title ILIKE '%scientist%' THEN 'data science'
                WHEN job_title ILIKE '%analyst%' THEN 'analytics'
                WHEN job_title ILIKE '%power bi%' OR job_title ILIKE '%bi %' THEN 'bi/visualisation'
                WHEN job_title ILIKE '%architect%' THEN 'architecture' ELSE 'other' END AS job_type
    FROM staged_jobs
    WHERE trim(job_title, ' ') != ''
)
SELECT row_number() OVER (ORDER BY job_type) AS jobtype_key, job_type, count(*) AS postings FROM typed GROUP BY job_type
