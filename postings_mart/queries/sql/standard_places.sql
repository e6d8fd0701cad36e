-- The standard name of each `text` in the enclosing query's `places`.
WITH tidy AS (
    SELECT row_id, {{stripped_text}} AS place, upper(place) AS capitals,
           regexp_matches(capitals, 'REMOTE|WORK FROM HOME|WFH|HYBRID|FLEXIBLE') AS is_remote,
           len(capitals) BETWEEN 5 AND 8 AND regexp_matches(capitals, '\p{Nd}') AND regexp_matches(capitals, '\pL')
               AS is_code
    FROM places
), cities AS (
    SELECT row_id, arg_max(city, len(area_prefix)) AS city
    FROM tidy JOIN postcode_areas ON starts_with(capitals, area_prefix)
    WHERE is_code
    GROUP BY row_id
)
SELECT row_id, CASE WHEN is_remote THEN 'Remote/Flexible' ELSE coalesce(city, place) END AS standard_name,
       CASE WHEN place IS NULL THEN 'missing' WHEN is_remote THEN 'remote'
            WHEN city IS NOT NULL THEN 'postcode' ELSE 'unchanged' END AS rule
FROM tidy LEFT JOIN cities USING (row_id)
