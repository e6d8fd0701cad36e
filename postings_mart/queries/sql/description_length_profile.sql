SELECT source_name, count(*) AS total_jobs, count(*) FILTER (n = 0) AS no_description,
       count(*) FILTER (n < 50) AS very_short, count(*) FILTER (n < 200) AS short_text,
       count(*) FILTER (n >= 500) AS adequate, min(n) AS min_length, max(n) AS max_length,
       floor(avg(n) + 0.5)::BIGINT AS avg_length
FROM (SELECT source_name, coalesce(len(job_description), 0)::INT AS n FROM staged_jobs)
GROUP BY ALL
