WITH training AS (
    SELECT *, unnest(if(ingested_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00', ['new'], ['old', 'new'])) AS model
    FROM {{title_documents}}
), titles AS (SELECT * FROM raw_jobs WHERE title != '')
SELECT title, max(confidence) FILTER (model = 'old') AS reused_confidence,
       max(confidence) FILTER (model = 'new') AS retrained_confidence,
       count(*) FILTER (confidence >= 0.7) = 1 AS decision_changed
FROM {{title_confidences}}
GROUP BY title
