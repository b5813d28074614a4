SELECT doc_id, count(*) AS measured, count(*) FILTER (dwell < 30) AS short_reads,
       avg(dwell) AS mean_dwell_s, median(dwell) AS median_dwell_s
FROM (SELECT *, date_diff('second', ts, lead(ts) OVER (PARTITION BY session_id ORDER BY seq, kind))
          AS dwell FROM all_events)
WHERE kind = 'open' AND dwell BETWEEN 0 AND 1800
GROUP BY ALL
