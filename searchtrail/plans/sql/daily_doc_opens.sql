SELECT open_date, doc_id, opens FROM archived_daily_opens
