WITH found AS (
    SELECT row_id, ' ' || lower(title) || ' ' AS text,
           CASE WHEN regexp_matches(text, '[^\pL\pN_](chief|c-level|cto|cio|cdo|ceo|cfo|vp|vice president)[^\pL\pN_]')
                THEN 'executive'
                WHEN regexp_matches(text, '[^\pL\pN_](director|head of)[^\pL\pN_]') THEN 'director'
                WHEN regexp_matches(text, '[^\pL\pN_](manager|mgr|management)[^\pL\pN_]') THEN 'manager'
                WHEN regexp_matches(text, '[^\pL\pN_](lead|principal|staff)[^\pL\pN_]') THEN 'lead'
                WHEN regexp_matches(text, '[^\pL\pN_](senior|sr|snr)[^\pL\pN_]') THEN 'senior'
                WHEN regexp_matches(text, '[^\pL\pN_](junior|jr|graduate|grad|associate)[^\pL\pN_]') THEN 'junior'
                WHEN regexp_matches(text, '[^\pL\pN_](entry.?level|trainee|intern|apprentice)[^\pL\pN_]') THEN 'entry'
           END AS by_title,
           TRY_CAST(regexp_extract(wording, '(\d+)\+?[\s\pZ]*(years?|yrs?)[\s\pZ]+(of[\s\pZ]+)?experience', 1)
               AS DOUBLE)
               AS asked
    FROM {{landed_texts}}
)
SELECT row_id,
       coalesce(by_title, CASE WHEN asked >= 10 THEN 'senior' WHEN asked < 2 THEN 'junior' ELSE 'mid' END)
           AS seniority_level,
       CASE WHEN by_title IS NOT NULL THEN 'title' WHEN asked IS NOT NULL THEN 'experience' ELSE 'default' END AS basis
FROM found
