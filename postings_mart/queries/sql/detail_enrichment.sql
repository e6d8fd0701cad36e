WITH details AS (
    SELECT * FROM {{detail_calls}} QUALIFY call_id = max(call_id) OVER (PARTITION BY source_name, job_id)
)
SELECT p.page_id, p.pos, p.job_id,
       CASE WHEN NOT needs_detail THEN 'not_needed' WHEN call_id IS NULL THEN 'no_detail' ELSE 'enriched' END
           AS outcome,
       if(outcome = 'enriched', d.contract_type, posting ->> 'contractType') AS contract_type,
       if(outcome = 'enriched', d.full_time, {{flag_words}}[lower(trim(posting ->> 'fullTime', ' '))]) AS full_time,
       if(outcome = 'enriched', d.part_time, {{flag_words}}[lower(trim(posting ->> 'partTime', ' '))]) AS part_time,
       if(outcome = 'enriched', d.salary_type, posting ->> 'salaryType') AS salary_type,
       if(outcome = 'enriched' AND len(d.body) > text_length, d.body, posting ->> 'jobDescription') AS job_description
FROM {{fetched}} p
JOIN {{truncated_descriptions}} t ON p.page_id = t.page_id AND p.pos = t.pos
LEFT JOIN details d ON p.source_name = d.source_name AND p.job_id = d.job_id
