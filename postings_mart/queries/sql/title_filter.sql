SELECT row_id, title, {{title_verdict}} AS verdict FROM raw_jobs
