SELECT time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(earlier) AS window_start, doc_id,
       count(*) AS opens
FROM (SELECT *, unnest([0, 30]) AS earlier FROM opened)
WHERE loaded_at <= ts + INTERVAL 24 HOUR
GROUP BY ALL
