WITH texts AS (
    SELECT page_id, pos, job_id, coalesce(posting ->> 'jobDescription', '') AS text, {{stripped_text}} AS body
    FROM {{fetched}}
)
SELECT page_id, pos, job_id, len(body)::INT AS text_length,
       text_length = 453 OR text_length < 200
           OR regexp_matches(lower(body), '(\.\.\.|…|[^\pL\pN_](more|click|apply|read|view|visit|download))$')
           AS is_truncated,
       is_truncated AND text_length < 500 AS needs_detail
FROM texts
