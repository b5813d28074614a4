WITH end_lines AS (
    SELECT file_id, session_seq, arg_max(coalesce(tokens[2], ''), line_no) AS t
    FROM logged_lines
    WHERE tokens[1] = 'SESSION_END'
    GROUP BY ALL
), ends AS (
    SELECT file_id, session_seq, try_strptime(t[4:10], '%m.%Y')::DATE AS month_start,
           least(month_start + (try_cast(t[:2] AS INT) - 1), last_day(month_start))
               + try_cast(t[12:] AS INTERVAL) AS end_ts
    FROM end_lines
    WHERE regexp_full_match(t, '\d\d\.\d\d\.\d{4}_\d\d:[0-5]\d:[0-5]\d')
      AND t[:2] BETWEEN '01' AND '31' AND t[7:10] <> '0000' AND t[12:] <= '24:00:00'
)
SELECT file_id, session_seq, start_ts, end_ts,
       CASE WHEN start_ts IS NULL THEN 'no_start' WHEN end_ts IS NULL THEN 'no_end'
            WHEN end_ts < start_ts THEN 'reversed' ELSE 'ok' END AS status,
       if(status = 'ok', date_diff('second', start_ts, end_ts), NULL) AS duration_s
FROM logged_events LEFT JOIN ends USING (file_id, session_seq)
WHERE kind = 'start'
