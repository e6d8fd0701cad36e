SELECT row_number() OVER (ORDER BY employer_id, employer_name) AS employer_key, *
FROM (SELECT DISTINCT employer_id, employer_name FROM staged_jobs)
WHERE employer_id IS NOT NULL AND employer_name IS NOT NULL
