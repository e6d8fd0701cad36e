WITH known AS (SELECT * FROM {{current_jobs}} WHERE employer_id IS NOT NULL), usual AS (
    SELECT employer_id, trim(employer_name, ' ') AS name
    FROM known
    WHERE name != ''
    GROUP BY employer_id, name
    QUALIFY row_number() OVER (PARTITION BY employer_id ORDER BY count(*) DESC, name) = 1
)
SELECT employer_id, name AS employer_name, count(*) AS jobs, count(*) / sum(count(*)) OVER () AS market_share,
       count(*) FILTER (expires_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS active_jobs,
       count(DISTINCT cleaned_place) AS places,
       coalesce(sum(applications) FILTER (applications >= 0), 0)::BIGINT AS applications,
       median(pay) AS median_pay, rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM known LEFT JOIN usual USING (employer_id)
GROUP BY employer_id, name
