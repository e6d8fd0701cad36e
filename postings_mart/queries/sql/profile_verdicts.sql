-- For each profile and each of the enclosing query's `titles`: whether it is kept, and the profile's own role for it.
WITH rules AS {{profile_rules}}, terms AS (
    SELECT profile_name, setting, target, position,
           unnest(CASE WHEN NOT uses_default THEN [term]
                       WHEN setting = 'title_include' THEN ['data', 'bi', 'analyst', 'fabric']
                       WHEN setting = 'title_exclude' THEN [
                           'trainee', 'intern', 'apprentice', 'asbestos', 'cabling', 'data protection',
                           'desktop support', 'data administrator', 'it support', 'laboratory analyst', 'lab analyst',
                           'lab technician', 'project manager', 'qc', 'qa', 'recruitment', 'test analyst'
                       ] END) AS needle
    FROM rules
), hits AS (
    SELECT profile_name, row_id, list(setting) AS settings,
           arg_min(target, position) FILTER (setting = 'role_categories') AS own_role
    FROM (SELECT row_id, lower(title) AS text FROM titles) JOIN terms ON {{term_occurs}}
    GROUP BY ALL
)
SELECT profile_name, row_id, own_role,
       coalesce(title, '') != '' AND NOT list_contains(coalesce(settings, []), 'title_exclude') AND (
           list_contains(coalesce(settings, []), 'title_include')
           OR profile_name NOT IN (SELECT profile_name FROM terms WHERE setting = 'title_include')
       ) AS kept
FROM (SELECT row_id, title, unnest((SELECT list(profile_name) FROM rule_profiles)) AS profile_name FROM titles)
LEFT JOIN hits USING (profile_name, row_id)
