WITH pieces AS (
    SELECT session_id, seq, result_docs, piece, translate(piece,
               'abcdefghijklmnopqrstuvwxyzАВСЕНКМОРТХавсенкмортх',
               'ABCDEFGHIJKLMNOPQRSTUVWXYZABCEHKMOPTXABCEHKMOPTX') AS doc_id
    FROM (SELECT *, unnest(regexp_split_to_array(field_value, '[\s\v,;]')) AS piece FROM card_values)
    WHERE field_code IN ('$0', '$134')
), requests AS (
    SELECT session_id, seq, doc_id, bool_or(piece = doc_id) AS exact,
           bool_or(list_contains(result_docs, doc_id)) AS found
    FROM pieces
    WHERE regexp_full_match(doc_id, '[A-Z][A-Z0-9]*_[0-9]+')
    GROUP BY ALL
)
SELECT doc_id, count(*) AS cards, count(*) FILTER (NOT exact) AS misspelt_cards,
       count(*) FILTER (found) AS found_cards
FROM requests
GROUP BY ALL
