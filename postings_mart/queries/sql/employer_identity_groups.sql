WITH RECURSIVE names AS (
    SELECT employer_id, nullif(lower(trim(employer_name, ' ')), '') AS name, count(*) AS postings
    FROM staged_jobs
    WHERE employer_id IS NOT NULL
    GROUP BY ALL
), reached (employer_id, other_id) AS (
    SELECT employer_id, employer_id FROM names
    UNION
    SELECT reached.employer_id, theirs.employer_id
    FROM reached JOIN names ours ON ours.employer_id = other_id JOIN names theirs ON ours.name = theirs.name
)
SELECT employer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(postings) OVER (PARTITION BY group_id)::BIGINT AS group_postings
FROM (SELECT employer_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT employer_id, sum(postings) AS postings FROM names GROUP BY ALL) USING (employer_id)
