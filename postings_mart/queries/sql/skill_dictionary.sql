WITH named AS (
    SELECT DISTINCT term, coalesce(canonical, term) AS skill
    FROM skill_terms LEFT JOIN skill_aliases ON variation = term
)
SELECT term, len(term) >= 3 AS usable, skill,
       coalesce((SELECT arg_max(category, term_id) FROM skill_terms t WHERE t.term = skill), 'uncategorized')
           AS category
FROM named
