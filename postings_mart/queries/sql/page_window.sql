WITH visited AS (
    SELECT run_id, page_no, page_id, len(results)::INT AS items, max_results
    FROM {{good_pages}} JOIN {{expected_pages}} USING (run_id)
    WHERE has_first AND page_no BETWEEN 1 AND expected_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, page_no)
), counted AS (
    SELECT *, (sum(items) OVER (PARTITION BY run_id ORDER BY page_no) - items)::BIGINT AS items_before FROM visited
)
SELECT run_id, page_no, page_id, items, items_before
FROM counted
QUALIFY NOT bool_or(page_no > 1 AND (items = 0 OR coalesce(max_results > 0 AND items_before >= max_results, false)))
            OVER (PARTITION BY run_id ORDER BY page_no)
