-- The parsed posting of each landing row, and its title and description as one lower-case text.
SELECT *, posting ->> 'jobTitle' AS title, posting ->> 'jobDescription' AS description,
       lower(concat(title, ' ', description)) AS wording
FROM (SELECT row_id, source_name, job_id, {{landed_json}} AS posting FROM raw_jobs)
