WITH titles AS (SELECT *, {{title_verdict}} = 'kept' AS by_default FROM {{current_landing}})
SELECT profile_name, source_name,
       count(*) FILTER (kept AND by_default) AS kept_by_both, count(*) FILTER (kept AND NOT by_default) AS gained,
       count(*) FILTER (by_default AND NOT kept) AS lost,
       count(*) FILTER (NOT kept AND NOT by_default) AS dropped_by_both
FROM titles JOIN {{profile_verdicts}} USING (row_id)
GROUP BY ALL
