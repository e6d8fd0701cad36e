-- The rules of every profile, with their position as written.
WITH typed_in AS (
    SELECT * FROM rule_profiles UNPIVOT INCLUDE NULLS (typed FOR setting IN (
        title_include, title_exclude, skill_patterns, alias_pairs, skill_groups, role_categories
    ))
), settings AS (
    SELECT *, setting IN ('skill_groups', 'role_categories') AS is_json,
           CASE WHEN is_json AND json_valid(typed) THEN json(typed) END AS groups,
           CASE WHEN is_json THEN NOT coalesce(regexp_full_match(
                    regexp_replace(groups, '"([^"\\]|\\.)*"', 's', 'g'), '\{(s:\[(s,?)*\],?)*\}'
                ), false)
                ELSE typed IS NULL OR (typed = '' AND setting NOT LIKE 'title%') END AS uses_default
    FROM typed_in
), items AS (
    SELECT profile_name, setting, unnest(parts) AS item, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, [{{stripped_text}} FOR text IN string_split(lower(typed), ',')] AS parts FROM settings)
    WHERE NOT is_json AND NOT uses_default
), pairs AS (
    SELECT *, [{{stripped_text}} FOR text IN [left(item, strpos(item, '->') - 1), item[strpos(item, '->') + 2:]]]
               AS sides
    FROM items
    WHERE setting = 'alias_pairs' AND contains(item, '->')
), grouped AS (
    SELECT profile_name, setting, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT *, map_entries(if(uses_default, NULL, groups)::MAP(VARCHAR, VARCHAR[])) AS entries FROM settings)
)
SELECT profile_name, setting, '' AS term, '' AS target, uses_default, 0 AS position FROM settings WHERE uses_default
UNION ALL
SELECT profile_name, setting, item, '', false, position FROM items WHERE setting != 'alias_pairs' AND item != ''
UNION ALL
SELECT profile_name, setting, sides[1], arg_max(sides[2], position), false, min(position)
FROM pairs
GROUP BY profile_name, setting, sides[1]
UNION ALL
SELECT profile_name, setting, unnest(entry.value), entry.key, false, position FROM grouped
