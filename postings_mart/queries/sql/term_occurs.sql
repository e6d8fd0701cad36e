-- Whether the enclosing query's `needle` lies in its `text` with a word boundary, marked '¦', at each end.
CASE WHEN contains(text, needle) THEN contains(
    regexp_replace(text, '[\pL\pN_]+', '¦\0¦', 'g'),
    '¦' || trim(regexp_replace(needle, '[\pL\pN_]+', '¦\0¦', 'g'), '¦') || '¦'
) ELSE false END
