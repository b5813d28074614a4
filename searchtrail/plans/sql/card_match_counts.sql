SELECT field, variant, searches FROM logged_card_matches
