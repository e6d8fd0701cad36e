WITH training AS (SELECT 0 AS model, * FROM {{title_documents}}), titles AS (
    SELECT * FROM {{fetched}} WHERE title != ''
)
SELECT page_id, pos, job_id, confidence, confidence >= 0.7 AS model_keeps, {{title_verdict}} = 'kept' AS rules_keep,
       model_keeps AND rules_keep AS both_keep
FROM titles JOIN {{title_confidences}} USING (title)
