-- Every fetched posting with its landing columns, verdict and enrichment.
SELECT p.*, posted_at, expires_at, date_modified, verdict, outcome, contract_type, full_time, part_time,
       job_description,
       coalesce(nullif(posting ->> 'employerName', ''), nullif(posting ->> 'employer', ''), posting ->> 'company')
           AS employer,
       coalesce(nullif(posting ->> 'locationName', ''), posting ->> 'location') AS location_name
FROM {{fetched}} p
JOIN {{posting_dates}} USING (page_id, pos)
JOIN {{posting_admission}} USING (page_id, pos)
JOIN {{detail_enrichment}} USING (page_id, pos)
