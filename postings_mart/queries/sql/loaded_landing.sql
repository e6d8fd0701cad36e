-- Landing after a load. SQL cannot state the canonical JSON, so content hashes are left out.
WITH loaded AS (
    SELECT source_name, job_id, title, employer, location_name, posted_at, expires_at, date_modified, job_description,
           TIMESTAMPTZ '2026-03-15 00:00:00+00' AS ingested_at,
           json_merge_patch(posting, json_object(
               'jobDescription', job_description, 'contractType', contract_type,
               'fullTime', full_time, 'partTime', part_time
           ))::VARCHAR AS raw_json
    FROM {{shaped_postings}} SEMI JOIN {{page_window}} USING (page_id)
    WHERE verdict = 'admitted'
    QUALIFY row_number() OVER (PARTITION BY source_name, job_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), stored AS {{current_landing}}
SELECT loaded.*, if(row_id IS NULL, 'inserted', 'updated') AS action
FROM loaded LEFT JOIN stored USING (source_name, job_id)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, content_hash), {{landed_json}} ->> 'jobDescription' AS job_description, 'kept' AS action
FROM stored ANTI JOIN loaded USING (source_name, job_id)
