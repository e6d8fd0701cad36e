WITH places AS (
    SELECT DISTINCT lower(trim(location_name, ' ')) AS place, nullif(lower(trim(work_location_type, ' ')), '') AS mode
    FROM staged_jobs
)
SELECT dense_rank() OVER (ORDER BY md5(place || '|' || mode) NULLS LAST) AS location_key,
       md5(place || '|' || mode) AS location_id,
       array_to_string(
           [if(regexp_matches(place[n - 1], '[\pL\pN]'), place[n], upper(place[n])) FOR n IN range(1, len(place) + 1)],
           ''
       ) AS location_name,
       mode AS work_location_type
FROM places
WHERE place != ''
