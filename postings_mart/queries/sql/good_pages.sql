-- Pages that were answered with a complete JSON object.
WITH answered AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body_json) THEN body_json END::JSON AS body
    FROM search_pages
)
SELECT page_id, run_id, source_name, page_no, fetched_at,
       CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') ELSE [] END AS results,
       CASE WHEN regexp_full_match(body -> 'totalResults', '-?\d+|"\d+"')
            THEN TRY_CAST(body ->> 'totalResults' AS BIGINT) END AS total_results
FROM answered
WHERE json_type(body) = 'OBJECT'
