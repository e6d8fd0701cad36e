WITH training AS (SELECT 0 AS model, * FROM {{title_documents}}), titles AS (SELECT * FROM raw_jobs WHERE title != '')
SELECT row_id, title, confidence, confidence >= 0.5 AS is_relevant FROM titles JOIN {{title_confidences}} USING (title)
