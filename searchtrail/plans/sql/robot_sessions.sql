SELECT session_id, count(ts) AS dated_events, median(gap) AS median_gap_s,
       count(*) FILTER (kind = 'open') AS opens
FROM (SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY session_id ORDER BY ts), ts) AS gap
      FROM all_events)
GROUP BY ALL
HAVING dated_events >= 20 AND median_gap_s <= 5
