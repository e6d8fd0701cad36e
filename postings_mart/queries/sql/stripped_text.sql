-- The enclosing query's `text` without Unicode white space at its ends.
regexp_replace(text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
