-- The verdict of the default term lists on the enclosing query's `title`.
CASE WHEN coalesce(title, '') = '' THEN 'no_title'
     WHEN regexp_matches(
         lower(title),
         '(^|[^\pL\pN_])(trainee|intern|apprentice|asbestos|cabling|data protection|desktop support'
         || '|data administrator|it support|laboratory analyst|lab analyst|lab technician|project manager|qc|qa'
         || '|recruitment|test analyst)([^\pL\pN_]|$)'
     ) THEN 'excluded'
     WHEN regexp_matches(lower(title), '(^|[^\pL\pN_])(data|bi|analyst|fabric)([^\pL\pN_]|$)') THEN 'kept'
     ELSE 'not_included' END
