SELECT session_id, count(*) FILTER (kind = 'quick') AS quick_searches,
       count(*) FILTER (kind = 'card') AS card_searches, count(*) FILTER (kind = 'open') AS opens,
       count(DISTINCT doc_id) AS documents, min(ts) AS first_ts, max(ts) AS last_ts
FROM all_events
GROUP BY ALL
