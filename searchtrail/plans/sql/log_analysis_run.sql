SELECT 'daily_opens' AS section, doc_id AS item, open_date, opens AS figure FROM logged_daily_opens
UNION ALL SELECT 'errors', code, NULL, errors FROM logged_error_counts
UNION ALL SELECT 'sessions', 'total', NULL, count(*) FROM logged_sessions
UNION ALL SELECT 'card_matches', field || ' ' || variant, NULL, searches FROM logged_card_matches
UNION ALL
SELECT 'card_matches', 'total', NULL, coalesce(sum(searches), 0)::BIGINT FROM logged_card_matches
