SELECT start_ts::DATE AS session_date, count(*) AS sessions, sum(lines)::BIGINT AS line_count,
       sum(strlen('SESSION_START ') + bytes)::BIGINT AS utf8_bytes
FROM (SELECT file_id, session_seq, count(*) AS lines, sum(strlen(line) + 1) AS bytes
      FROM logged_lines GROUP BY ALL)
JOIN logged_events USING (file_id, session_seq)
WHERE kind = 'start'
GROUP BY ALL
