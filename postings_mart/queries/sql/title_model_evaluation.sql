WITH titles AS (SELECT *, ((id % 5 + 5) % 5)::INT AS fold FROM {{title_documents}}), training AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS model FROM titles) WHERE model != fold
), scored AS (
    SELECT fold, relevant, confidence, unnest([50, 70]) AS threshold_pct
    FROM titles JOIN {{title_confidences}} USING (title)
    WHERE model = fold
)
SELECT fold, threshold_pct,
       count(*) FILTER (relevant AND confidence >= threshold_pct / 100) AS true_positives,
       count(*) FILTER (relevant) - true_positives AS false_negatives,
       count(*) FILTER (NOT relevant AND confidence >= threshold_pct / 100) AS false_positives,
       count(*) FILTER (NOT relevant) - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT fold::INT AS fold, unnest([50, 70]) AS threshold_pct FROM range(5) folds (fold))
LEFT JOIN scored USING (fold, threshold_pct)
GROUP BY fold, threshold_pct
