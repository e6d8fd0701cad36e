SELECT count(DISTINCT employer_id) AS ids_in_jobs,
       count(DISTINCT employer_id) FILTER (names > 0) AS ids_in_dimension,
       ids_in_jobs = ids_in_dimension AS consistent,
       count(DISTINCT employer_id) FILTER (names > 1) AS ids_with_several_names,
       count(*) FILTER (names IS NULL) AS rows_without_employer
FROM staged_jobs
LEFT JOIN (SELECT employer_id, count(*) AS names FROM {{dim_employer}} GROUP BY ALL) USING (employer_id)
