-- How often each term occurs in each of the enclosing query's `titles`.
WITH words AS (
    SELECT title, [
        word FOR word IN regexp_extract_all(lower(title), '[\pL\pN_]{2,}')
        IF word NOT IN ('an', 'and', 'at', 'for', 'in', 'it', 'of', 'on', 'or', 'the', 'to', 'with')
    ] AS w
    FROM (SELECT DISTINCT title FROM titles)
)
SELECT title, term, count(*) AS occurrences
FROM (SELECT title, unnest(w || [w[n] || ' ' || w[n + 1] FOR n IN range(1, len(w))]) AS term FROM words)
GROUP BY ALL
