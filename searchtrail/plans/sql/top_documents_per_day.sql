SELECT open_date,
       (row_number() OVER (PARTITION BY open_date ORDER BY opens DESC, doc_id))::INT AS place,
       doc_id, opens, opens / sum(opens) OVER (PARTITION BY open_date) AS day_share
FROM archived_daily_opens
WHERE open_date IS NOT NULL
QUALIFY place <= 10
