WITH signs AS (
    SELECT row_id, wording, stated_period,
           coalesce(nullif(minimum_salary, 0), salary_min) AS low,
           coalesce(nullif(maximum_salary, 0), salary_max) AS high,
           CASE WHEN regexp_matches(wording, '(^|[^\pL\pN_])p?\d')
                THEN replace(regexp_extract(wording, '\d+(,\d{3})*(\.\d+)?'), ',', '')::DOUBLE END AS number
    FROM {{landed_texts}}
    JOIN {{typed_values}} USING (row_id)
    JOIN {{salary_from_text}} USING (row_id)
    JOIN {{pay_period_stated}} USING (row_id)
), choices AS (
    SELECT row_id,
           CASE WHEN wording = ' ' OR (low = 0 AND high = 0) THEN [] ELSE [
               stated_period,
               CASE WHEN coalesce(low, 0) <= 0 THEN NULL WHEN low >= 5001 OR high >= 5001 THEN 'per annum'
                    WHEN low <= 50 THEN 'per hour' WHEN low <= 5000 THEN 'per day' END,
               CASE WHEN number <= 50 THEN 'per hour'
                    WHEN number BETWEEN 51 AND 200 OR number BETWEEN 201 AND 5000 THEN 'per day'
                    WHEN number >= 5001 THEN 'per annum' END
           ] END AS periods,
           list_position([period IS NOT NULL FOR period IN periods], true) AS chosen
    FROM signs
)
SELECT row_id, periods[chosen] AS salary_type, ['stated', 'amount', 'first_number'][chosen] AS basis FROM choices
