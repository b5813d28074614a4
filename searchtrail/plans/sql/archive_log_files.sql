WITH stored AS (
    SELECT kind, ts, start_ts, file_id, search_id FROM logged_searches
    UNION ALL SELECT 'open', if(ts_imputed, NULL, ts), start_ts, file_id, search_id FROM logged_opens
)
SELECT kind || '_events' AS table_name, count(file_id) AS stored_rows,
       count(file_id) AS event_count, 0::BIGINT AS headless,
       count(file_id) FILTER (ts IS NULL) AS undated,
       count(*) FILTER (ts < start_ts) AS before_start,
       count(*) FILTER (landed_at > ts + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (search_id = 'NO_ID') AS no_id
FROM unnest(['quick', 'card', 'open']) kinds(kind)
LEFT JOIN stored USING (kind)
LEFT JOIN log_files USING (file_id)
GROUP BY ALL
