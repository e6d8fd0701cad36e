-- Texts are cut at each ampersand; a piece that starts with a number or the longest known name is replaced.
WITH texts AS {{landed_texts}}, pieces AS (
    SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT row_id, string_split(description, '&') AS parts FROM texts)
), named AS (
    SELECT row_id, piece_no, arg_max(characters || piece[len(name) + 1:], len(name)) AS replaced
    FROM (SELECT *, piece[:unnest(range(2, 33))] AS name FROM pieces) JOIN {{html_entities}} USING (name)
    GROUP BY ALL
), decoded_pieces AS (
    SELECT row_id, piece_no, regexp_extract(piece, '^#(\d+|[xX][0-9a-fA-F]+);?') AS number,
           CASE WHEN piece_no = 1 THEN piece
                WHEN number != '' THEN chr(replace(lower(trim(number, '#;')), 'x', '0x')::INT)
                    || piece[len(number) + 1:]
                ELSE coalesce(replaced, '&' || piece) END AS text
    FROM pieces LEFT JOIN named USING (row_id, piece_no)
)
SELECT row_id, string_agg(text, '' ORDER BY piece_no) AS decoded, decoded IS DISTINCT FROM description AS changed
FROM texts LEFT JOIN decoded_pieces USING (row_id)
GROUP BY row_id, description
