WITH matches AS (
    SELECT row_id, lower(decoded) AS text,
           [
               regexp_extract(
                   text,
                   '(?:salary|compensation|package|pay|remuneration)[\s\pZ:]*(?:circa|approx\.?|approximately)?[\s\pZ]*'
                   || {{amount_pattern}} || '[\s\pZ]*(?:to|-|–|—)[\s\pZ]*' || {{amount_pattern}},
                   ['a', 'b']
               ),
               regexp_extract(
                   text,
                   '£[\s\pZ]?((?:\d{1,3}(?:[, ]\d{3})+|\d+)k?)[\s\pZ]*(?:to|-|–|—)[\s\pZ]*' || {{amount_pattern}},
                   ['a', 'b']
               ),
               regexp_extract(
                   text,
                   'between[\s\pZ]+' || {{amount_pattern}} || '[\s\pZ]+and[\s\pZ]+' || {{amount_pattern}},
                   ['a', 'b']
               ),
               regexp_extract(
                   text,
                   'from[\s\pZ]+' || {{amount_pattern}} || '[\s\pZ]+(?:to|up to)[\s\pZ]+' || {{amount_pattern}},
                   ['a', 'b']
               )
           ] AS found
    FROM {{description_decode}}
), amounts AS (
    SELECT row_id, [[{{figure_amount}} FOR figure IN [pair.a, pair.b]] FOR pair IN found] AS pairs FROM matches
)
SELECT row_id, list_position([list_count(pair) FOR pair IN pairs], 2) AS pattern_no,
       list_min(pairs[pattern_no]) AS salary_min, list_max(pairs[pattern_no]) AS salary_max
FROM amounts
