SELECT session_id, seq, doc_id, min(spelling) AS spelling, ts
FROM card_values JOIN watch_terms ON contains(field_value, spelling)
WHERE field_code IN ('$0', '$134')
GROUP BY ALL
