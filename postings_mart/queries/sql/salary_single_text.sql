WITH matches AS (
    SELECT row_id,
           [
               regexp_extract(lower(decoded), 'up to[\s\pZ]+£?[\s\pZ]?(\d{1,3}([ ,]\d{3})?k?)', 1),
               regexp_extract(lower(decoded), 'from[\s\pZ]+£?[\s\pZ]?(\d{1,3}([ ,]\d{3})?k?)', 1),
               regexp_extract(lower(decoded[:200]), '[-/][\s\pZ]*£[\s\pZ]?(\d{1,3}([, ]\d{3})*k?)', 1)
           ] AS figures,
           [{{figure_amount}} FOR figure IN figures] AS amounts
    FROM {{description_decode}}
), chosen AS (
    SELECT *, CASE WHEN amounts[1] IS NOT NULL THEN 1 WHEN amounts[2] IS NOT NULL THEN 2
                   WHEN amounts[3] >= 10000 OR (contains(figures[3], 'k') AND amounts[3] != 0) THEN 3 END AS rule_no
    FROM matches
)
SELECT row_id, ['up_to', 'from', 'headline'][rule_no] AS rule, amounts[rule_no] AS amount FROM chosen
