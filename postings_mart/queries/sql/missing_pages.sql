WITH wanted AS (
    SELECT run_id, unnest(generate_series(1, expected_pages))::INT AS page_no, expected_pages FROM {{expected_pages}}
)
SELECT run_id, page_no, expected_pages, count(page_id) AS attempts,
       CASE WHEN count(page_id) > 0 THEN 'failed' ELSE 'absent' END AS reason
FROM wanted ANTI JOIN {{good_pages}} USING (run_id, page_no)
LEFT JOIN search_pages USING (run_id, page_no)
GROUP BY run_id, page_no, expected_pages
