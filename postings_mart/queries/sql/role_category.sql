WITH titles AS (SELECT row_id, ' ' || lower(title) || ' ' AS text FROM {{landed_texts}})
SELECT row_id,
       CASE WHEN regexp_matches(
                text, '[^\pL\pN_](engineer|engineering|developer|devops|infrastructure|platform)[^\pL\pN_]'
            ) THEN 'Engineering'
            WHEN regexp_matches(text, '[^\pL\pN_](analyst|analytics|business intelligence|bi|data analyst)[^\pL\pN_]')
            THEN 'Analyst'
            WHEN regexp_matches(text, '[^\pL\pN_](scientist|research|machine learning|ml engineer)[^\pL\pN_]')
            THEN 'Scientist'
            WHEN regexp_matches(text, '[^\pL\pN_](architect|architecture)[^\pL\pN_]') THEN 'Architect'
            ELSE 'Other' END AS job_role_category
FROM titles
