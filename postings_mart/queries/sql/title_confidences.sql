-- The confidence of each model of the enclosing query's `training` documents in each of its `titles`.
WITH scores AS (
    SELECT model, title, sqrt(sum((occurrences * idf) ** 2)) AS norm,
           sum(occurrences * idf * log_relevant) / norm AS pro, sum(occurrences * idf * log_rejected) / norm AS contra
    FROM {{term_occurrences}} JOIN {{fitted_models}} USING (term)
    GROUP BY model, title
), priors AS (SELECT model, avg(relevant::INT) AS share FROM training GROUP BY model)
SELECT model, title, coalesce(share * exp(pro) / (share * exp(pro) + (1 - share) * exp(contra)), share) AS confidence
FROM (SELECT DISTINCT title, unnest((SELECT list(model) FROM priors)) AS model FROM titles)
JOIN priors USING (model)
LEFT JOIN scores USING (model, title)
