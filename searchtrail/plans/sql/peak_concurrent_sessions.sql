WITH spans AS (
    SELECT session_id, min(ts) AS since, max(ts) AS until
    FROM (SELECT session_id, ts FROM all_events UNION ALL FROM session_heads)
    GROUP BY ALL
), days AS (
    SELECT midnight::DATE AS active_date, greatest(since, midnight) AS since, until
    FROM (SELECT *, unnest(generate_series(since::DATE, until::DATE, INTERVAL 1 DAY)) AS midnight
          FROM spans)
), moments AS (
    SELECT active_date, m.since AS moment, count(*) AS sessions,
           count(*) FILTER (m.since BETWEEN d.since AND d.until) AS active
    FROM (SELECT DISTINCT active_date, since FROM days) m JOIN days d USING (active_date)
    GROUP BY ALL
)
SELECT active_date, sessions, active AS peak, moment AS peak_at
FROM moments
QUALIFY row_number() OVER (PARTITION BY active_date ORDER BY active DESC, moment) = 1
