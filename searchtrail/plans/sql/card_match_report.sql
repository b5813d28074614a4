SELECT field, variant, searches FROM logged_card_matches
UNION ALL
SELECT 'total', 'total', coalesce(sum(searches), 0)::BIGINT FROM logged_card_matches
