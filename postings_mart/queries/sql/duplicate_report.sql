SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows, count(copies) AS unique_keys,
       count(*) FILTER (copies > 1) AS duplicate_keys, total_rows - unique_keys AS extra_rows,
       extra_rows = 0 AS is_clean,
       coalesce(
           list(concat_ws('/', source_name, job_id, skill) || ':' || copies
                ORDER BY copies DESC, source_name, job_id, skill) FILTER (copies > 1),
           []
       )[:3] AS samples
FROM (SELECT unnest(['raw_jobs', 'staged_jobs', 'job_skills']) AS table_name)
LEFT JOIN {{key_copies}} USING (table_name)
GROUP BY table_name
