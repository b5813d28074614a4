SELECT file_id, session_seq, seq, kind, time_text, ts,
       CASE WHEN time_text = '' THEN 'missing' WHEN bad_time THEN 'invalid' ELSE 'ok' END AS ts_status
FROM logged_events
WHERE complete
