WITH places AS (SELECT row_id, location_name AS text FROM raw_jobs)
SELECT * FROM {{standard_places}}
