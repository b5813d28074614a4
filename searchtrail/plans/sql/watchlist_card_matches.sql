WITH counted AS (
    SELECT doc_id, spelling,
           count(DISTINCT (session_id, seq)) FILTER (field_code = '$0') AS cards_0,
           count(DISTINCT (session_id, seq)) FILTER (field_code = '$134') AS cards_134
    FROM watch_terms LEFT JOIN card_values ON contains(field_value, spelling)
    GROUP BY ALL
)
SELECT *, (sum(cards_0 + cards_134) OVER (PARTITION BY doc_id))::BIGINT AS doc_total FROM counted
