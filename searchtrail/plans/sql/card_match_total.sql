SELECT coalesce(sum(searches), 0)::BIGINT AS total FROM logged_card_matches
