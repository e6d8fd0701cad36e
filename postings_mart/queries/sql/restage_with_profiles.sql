WITH titles AS (
    SELECT * FROM {{landed_texts}} SEMI JOIN {{current_landing}} USING (row_id) WHERE description IS NOT NULL
), own AS {{profile_rules}}, chosen AS (
    SELECT own.* FROM own JOIN rule_profiles USING (profile_name)
    WHERE setting = if(skill_groups != '', 'skill_groups', 'skill_patterns')
), listed AS (
    SELECT profile_name, unnest(if(uses_default, (SELECT list(term) FROM skill_terms), [term])) AS term FROM chosen
), dictionary AS (
    SELECT l.profile_name, lower(l.term) AS needle,
           coalesce(if(alias_pairs != '', own.target, canonical), l.term) AS skill
    FROM listed l
    JOIN rule_profiles p ON l.profile_name = p.profile_name
    LEFT JOIN own ON own.profile_name = l.profile_name AND own.setting = 'alias_pairs' AND own.term = l.term
    LEFT JOIN skill_aliases ON variation = l.term
    WHERE len(l.term) >= 3
), found AS (
    SELECT profile_name, row_id, list(DISTINCT skill ORDER BY skill) AS skills
    FROM (SELECT row_id, lower(description) AS text FROM titles)
    JOIN (SELECT DISTINCT needle FROM dictionary) ON {{term_occurs}}
    JOIN dictionary USING (needle)
    GROUP BY ALL
)
SELECT profile_name, source_name, job_id, title AS job_title,
       CASE WHEN profile_name IN (SELECT profile_name FROM own WHERE setting = 'role_categories' AND uses_default)
            THEN job_role_category ELSE coalesce(own_role, 'Other') END AS job_role_category,
       coalesce(skills, []) AS skills
FROM titles
JOIN {{profile_verdicts}} USING (row_id)
JOIN {{role_category}} USING (row_id)
LEFT JOIN found USING (profile_name, row_id)
WHERE kept
