SELECT make_timestamp(epoch_us(extracted_at))::DATE AS extracted_date, skill,
       count(DISTINCT (source_name, job_id)) AS jobs
FROM {{labelled_skills}}
WHERE skill IS NOT NULL
GROUP BY ALL
