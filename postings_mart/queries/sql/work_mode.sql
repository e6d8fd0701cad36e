SELECT row_id,
       CASE WHEN regexp_matches(
                wording,
                '(^|[^\pL\pN_])(hybrid'
                || '|\d+[\s\pZ]*days?[\s\pZ]+((in|at|in the|per)[\s\pZ]+(the )?office|remote|home|wfh)'
                || '|flexible[\s\pZ]+work(ing)?|part.?remote|combination of (remote|home) and office'
                || '|remotely or on.?site|on.?site or remotely|office and remote|remote and office)([^\pL\pN_]|$)'
            ) THEN 'hybrid'
            WHEN regexp_matches(
                wording,
                '(^|[^\pL\pN_])(remote[\s\pZ]+(role|position|job|location|working)|work from home|wfh|home.?based'
                || '|remote.?(first|only)|anywhere in (the )?uk|100% remote)([^\pL\pN_]|$)'
            ) THEN 'remote'
            WHEN regexp_matches(
                wording,
                '(^|[^\pL\pN_])((on.?site|in.?office|office.?based|at our office)([^\pL\pN_]|$)'
                || '|based[\s\pZ]+(in|at)[\s\pZ][a-z\s\pZ]*([a-z]([^\pL\pN_]|$)|[\s\pZ][\pL\pN_]))'
            ) THEN 'office'
            ELSE 'unknown' END AS work_location_type
FROM {{landed_texts}}
