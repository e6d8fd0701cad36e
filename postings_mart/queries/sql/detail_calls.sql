-- Each detail answer once, with its stripped description.
SELECT DISTINCT *, coalesce(job_description, '') AS text, {{stripped_text}} AS body FROM job_details
