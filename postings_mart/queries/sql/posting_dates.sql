WITH texts AS (
    SELECT page_id, pos, unnest(['posted', 'expires', 'modified']) AS kind,
           unnest([(posting ->> 'datePosted'), (posting ->> 'expirationDate'), (posting ->> 'dateModified')]) AS text
    FROM {{fetched}}
), parts AS (
    SELECT *,
           regexp_extract(
               text, '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d:\d\d)(?:(:\d\d)(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?$',
               ['day', 'clock', 'seconds', 'fraction', 'zone']
           ) AS iso
    FROM texts
), instants AS (
    SELECT page_id, pos, kind,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text || ' +00', '%d/%m/%Y %z')
                ELSE try_strptime(
                    concat(
                        replace(iso.day, '-', ''), ' ', coalesce(nullif(iso.clock, ''), '00:00'),
                        coalesce(nullif(iso.seconds, ''), ':00'), rpad(coalesce(nullif(iso.fraction, ''), '.'), 7, '0'),
                        CASE WHEN len(iso.zone) > 1 THEN iso.zone ELSE '+00' END
                    ),
                    '%Y%m%d %H:%M:%S.%f%z'
                ) END AS instant
    FROM parts
)
SELECT page_id, pos,
       max(instant) FILTER (kind = 'posted') AS posted_at,
       max(instant) FILTER (kind = 'expires') AS expires_at,
       max(instant) FILTER (kind = 'modified') AS date_modified
FROM instants
GROUP BY ALL
