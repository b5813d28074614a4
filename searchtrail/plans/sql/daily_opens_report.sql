SELECT row_number() OVER (ORDER BY open_date NULLS FIRST, doc_id) AS row_no, *
FROM logged_daily_opens
