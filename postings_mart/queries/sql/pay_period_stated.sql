WITH rates AS (
    SELECT row_id, wording,
           [TRY_CAST(replace(number, ',', '') AS DOUBLE) < 5000 FOR number IN [
               regexp_extract(
                   wording,
                   '(?:^|[^\pL\pN_])p?(\d+(?:,\d{3})*\.?\d*)'
                   || '(?:[\s\pZ]*(?:per[\s\pZ]*hour|ph(?:[^\pL\pN_]|$)|p/h|/hour|hourly)'
                   || '|[.\s\pZ][\s\pZ]*hour[\s\pZ]*rate)',
                   1
               ),
               regexp_extract(
                   wording,
                   '(?:(?:(?:^|[^\pL\pN_])(?:per[\s\pZ]*hour|ph[\s\pZ]|p/h|hourly|hour[\s\pZ]*rate)|[\pL\pN_]/hour)'
                   || '[\s\pZ]*[£p]?|(?:^|[^\pL\pN_])ph£)(\d+(?:,\d{3})*)',
                   1
               ),
               regexp_extract(
                   wording,
                   '(?:^|[^\pL\pN_])p?(\d+(?:,\d{3})*\.?\d*)'
                   || '[\s\pZ]*(?:per[\s\pZ]*day|pd(?:[^\pL\pN_]|$)|p/d|/day|day[\s\pZ]*rate|daily)',
                   1
               ),
               regexp_extract(
                   wording,
                   '(?:(?:(?:^|[^\pL\pN_])(?:per[\s\pZ]*day|pd[\s\pZ]|p/d|day[\s\pZ]*rate|daily)|[\pL\pN_]/day)'
                   || '[\s\pZ]*[£p]?|(?:^|[^\pL\pN_])pd£)(\d+(?:,\d{3})*)',
                   1
               )
           ]] AS plausible
    FROM {{landed_texts}}
)
SELECT row_id,
       CASE WHEN plausible[1] OR plausible[2] THEN 'per hour'
            WHEN plausible[3] OR plausible[4] THEN 'per day'
            WHEN regexp_matches(
                wording,
                '(^|[^\pL\pN_])p?\d+(,\d{3})*\.?\d*[\s\pZ]*(per[\s\pZ]*week|pw([^\pL\pN_]|$)|p/w|/week)'
                || '|((^|[^\pL\pN_])(per[\s\pZ]*week|pw[\s\pZ]|p/w)|[\pL\pN_]/week)[\s\pZ]*[£p]?\d|(^|[^\pL\pN_])pw£\d'
            ) THEN 'per week'
            WHEN regexp_matches(
                wording,
                '(^|[^\pL\pN_])p?\d+(,\d{3})*\.?\d*[\s\pZ]*(per[\s\pZ]*month|pcm|p\.c\.m|/month|monthly)'
                || '|((^|[^\pL\pN_])(per[\s\pZ]*month|pcm|p\.c\.m|monthly)|[\pL\pN_]/month)[\s\pZ]*[£p]?\d'
            ) THEN 'per month'
            WHEN regexp_matches(wording, '(^|[^\pL\pN_])(per annum|p\.a|per year|per annual)([^\pL\pN_]|$)|annually')
            THEN 'per annum' END AS stated_period
FROM rates
