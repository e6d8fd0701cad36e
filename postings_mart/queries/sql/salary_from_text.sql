WITH texts AS {{description_decode}}, pieces AS (
    SELECT row_id, decoded, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, string_split(decoded, '£') AS parts FROM texts)
), signs AS (
    SELECT *, (sum(len(piece) + 1) OVER (PARTITION BY row_id ORDER BY piece_no) - len(piece) - 1)::BIGINT AS sign_at,
           regexp_extract(piece, '^([\s\pZ]?((?:\d{1,3}(?:[, ]\d{3})+|\d+)k?))', ['whole', 'figure']) AS found
    FROM pieces
), amounts AS (
    SELECT row_id, piece_no, found.figure AS figure, {{figure_amount}} AS amount,
           decoded[greatest(sign_at - 20, 1):sign_at + len(found.whole) + 30] AS passage
    FROM signs
    WHERE piece_no > 1
), scans AS (
    SELECT row_id, list(amount ORDER BY piece_no)[:2] AS scanned
    FROM amounts
    WHERE (amount >= 10000 OR (contains(figure, 'k') AND amount != 0))
      AND NOT regexp_matches(lower(passage), '\d[\s\pZ]*(day|week|month|year|x|times|%|percent)')
    GROUP BY row_id
)
SELECT row_id,
       CASE WHEN pattern_no IS NOT NULL THEN 'range' WHEN rule IS NOT NULL THEN 'single'
            WHEN scanned IS NOT NULL THEN 'scan' END AS method,
       coalesce(r.salary_min, amount, list_min(scanned)) AS salary_min,
       coalesce(r.salary_max, amount, list_max(scanned)) AS salary_max,
       CASE WHEN regexp_matches(lower(decoded), '£|gbp|per annum') THEN 'GBP' END AS currency
FROM texts
JOIN {{salary_range_text}} r USING (row_id)
JOIN {{salary_single_text}} USING (row_id)
LEFT JOIN scans USING (row_id)
