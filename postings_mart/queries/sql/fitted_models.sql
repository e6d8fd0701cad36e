-- One model for each `model` of the enclosing query's `training` documents.
WITH titles AS (SELECT title FROM training), counted AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY model) AS n FROM training)
    JOIN {{term_occurrences}} USING (title)
), vocabulary AS (
    SELECT model, term, count(*) AS doc_count, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM counted
    GROUP BY model, term, n
    HAVING count(*) <= 0.9 * n
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY sum(occurrences) DESC, term) <= 500
), weighted AS (
    SELECT *, occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY model, relevant, id)) AS weight
    FROM counted JOIN vocabulary USING (model, term)
), masses AS (
    SELECT model, term, doc_count, idf, sum(if(relevant, weight, 0)) AS pro, sum(if(relevant, 0, weight)) AS contra
    FROM weighted
    GROUP BY ALL
)
SELECT model, term, doc_count, idf,
       ln((pro + 0.1) / (sum(pro) OVER own + 0.1 * count(*) OVER own)) AS log_relevant,
       ln((contra + 0.1) / (sum(contra) OVER own + 0.1 * count(*) OVER own)) AS log_rejected
FROM masses
WINDOW own AS (PARTITION BY model)
