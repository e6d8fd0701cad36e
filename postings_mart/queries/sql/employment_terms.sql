WITH cues AS (
    SELECT row_id, lower(posting ->> 'contractType') AS given_contract, full_time AS given_full,
           part_time AS given_part,
           CASE WHEN regexp_matches(wording, 'permanent|perm (role|position|basis)') THEN 'permanent'
                WHEN regexp_matches(wording, 'fixed[ -]term|ftc') THEN 'fixed term'
                WHEN regexp_matches(wording, 'contract (role|position|basis)|on contract') THEN 'contract'
                WHEN regexp_matches(wording, 'temporary|temp (role|position)|interim') THEN 'temporary'
           END AS detected_contract,
           regexp_matches(wording, 'full[ -]?time|ft role') AS says_full,
           regexp_matches(wording, 'part[ -]?time|pt role') AS says_part,
           coalesce(detected_contract, given_contract, 'permanent') AS contract_type,
           says_part OR coalesce(given_part, false) AS is_part
    FROM {{landed_texts}} JOIN {{typed_values}} USING (row_id)
)
SELECT row_id, detected_contract, contract_type,
       CASE WHEN says_full OR (detected_contract = 'permanent' AND NOT says_part) THEN true
            ELSE coalesce(given_full, contract_type = 'permanent' AND NOT is_part) END AS full_time,
       is_part AS part_time
FROM cues
