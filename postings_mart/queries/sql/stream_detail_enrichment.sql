SELECT p.page_id, p.pos, call_id, p.source_name, p.job_id, contract_type,
       len(body) > t.text_length AS description_replaced, greatest(len(body), t.text_length)::INT AS text_length
FROM {{fetched}} p
JOIN {{truncated_descriptions}} t ON p.page_id = t.page_id AND p.pos = t.pos
JOIN {{detail_calls}} d ON p.source_name = d.source_name AND p.job_id = d.job_id
WHERE needs_detail AND epoch_us(d.fetched_at) - epoch_us(p.fetched_at) BETWEEN 0 AND 86400000000
