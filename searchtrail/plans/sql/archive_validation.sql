SELECT kind || '_events' AS table_name, stored_rows, count(seq) AS event_count,
       count(seq) FILTER (h.session_id IS NULL) AS headless,
       count(seq) FILTER (ts IS NULL) AS undated,
       count(seq) FILTER (ts < start_ts) AS before_start,
       count(seq) FILTER (loaded_at > ts + INTERVAL 24 HOUR) AS late,
       count(seq) FILTER (search_id = 'NO_ID') AS no_id
FROM (SELECT 'quick' AS kind, count(*) AS stored_rows FROM quick_events
      UNION ALL SELECT 'card', count(*) FROM card_events
      UNION ALL SELECT 'open', count(*) FROM open_events)
LEFT JOIN (FROM all_searches UNION ALL BY NAME SELECT 'open' AS kind, * FROM opened) e USING (kind)
LEFT JOIN session_heads h ON h.session_id = e.session_id
GROUP BY ALL
