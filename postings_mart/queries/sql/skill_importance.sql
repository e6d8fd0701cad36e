SELECT row_id, term, skill,
       coalesce([level[1] FOR level IN [
           ['essential',
            '(essential[\s\pZ]+(knowledge|experience|skills?)|(must|required to) (have|know|understand)'
            || '|strong (knowledge|experience|understanding|proficiency)|proven (knowledge|experience|understanding))'
            || '[^.]{0,100}<S>|<S>[\s\pZ]+((is|are) )?(essential|required|mandatory|must have)'],
           ['preferred',
            '(preferred|preferably|preference|ideally)[^.]{0,100}<S>|<S>[\s\pZ]+((is|are) )?(preferred|desirable)'],
           ['nice_to_have',
            '(nice to have|bonus)[^.]{0,100}<S>|<S>[\s\pZ]+(would be )?(a plus|beneficial|advantageous)']
       ] IF regexp_matches(text, replace(level[2], '<S>', literal))][1], 'unknown') AS importance_level
FROM {{term_mentions}}
