SELECT open_date, doc_id, opens FROM logged_daily_opens
