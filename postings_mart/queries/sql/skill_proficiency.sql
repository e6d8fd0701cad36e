SELECT row_id, term, skill,
       coalesce([level[1] FOR level IN [
           ['expert',
            '(expert(ise)? ((in|with|using) )?|deep (knowledge|understanding|experience) ((of|in|with) )?'
            || '|mastery ((of|in) )?)<S>|<S>[\s\pZ]+expert'],
           ['senior',
            '((senior|advanced)[^.]{0,50}|extensive (knowledge|experience) ((of|in|with) )?)<S>'
            || '|<S>[\s\pZ]+(at an? )?advanced '],
           ['intermediate',
            '(intermediate[^.]{0,50}|working knowledge ((of|in) )?|proficien(t|cy) ((in|with) )?'
            || '|solid (knowledge|understanding|experience) ((of|in|with) )?'
            || '|strong ((skills?|knowledge|understanding) )?((in|with|of) )?|experience ((with|in|using) )?'
            || '|knowledge of )<S>'],
           ['basic',
            '((basic|fundamental)[^.]{0,50}|familiarit(y|ies) ((with|in) )?|(exposure to|understanding of) )<S>']
       ] IF regexp_matches(text, replace(level[2], '<S>', literal))][1], 'unknown') AS proficiency_level
FROM {{term_mentions}}
