-- The numbers and flags of every landing row.
WITH texts AS (
    SELECT row_id, title IS NOT NULL AND description IS NOT NULL AS has_text,
           ['employerId', 'minimumSalary', 'maximumSalary', 'applications', 'fullTime', 'partTime'] AS names,
           [trim(json_extract_string(posting, name), ' ') FOR name IN names] AS given
    FROM {{landed_texts}}
), typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(given[1], '^[+-]?\d+$') AS BIGINT) AS employer_id,
           TRY_CAST(regexp_extract(given[2], '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS low,
           TRY_CAST(regexp_extract(given[3], '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS high,
           CASE WHEN isfinite(low) THEN low END AS minimum_salary,
           CASE WHEN isfinite(high) THEN high END AS maximum_salary,
           TRY_CAST(regexp_extract(given[4], '^[+-]?\d+$') AS INT) AS applications,
           {{flag_words}}[lower(given[5])] AS full_time,
           {{flag_words}}[lower(given[6])] AS part_time,
           [employer_id IS NULL, minimum_salary IS NULL, maximum_salary IS NULL, applications IS NULL,
            full_time IS NULL, part_time IS NULL] AS unread
    FROM texts
)
SELECT * EXCLUDE (names, given, low, high, unread),
       [names[n] FOR n IN range(1, 7) IF given[n] IS NOT NULL AND unread[n]] AS bad_fields
FROM typed
