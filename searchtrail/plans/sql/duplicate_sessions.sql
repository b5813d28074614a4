SELECT file_id, session_seq, first_value(file_id) OVER arrival AS original_file_id,
       first_value(session_seq) OVER arrival AS original_session_seq
FROM (SELECT file_id, session_seq, string_agg(line, chr(10) ORDER BY line_no) AS body
      FROM logged_lines GROUP BY ALL)
JOIN log_files USING (file_id)
WINDOW arrival AS (PARTITION BY body ORDER BY landed_at, file_id, session_seq)
QUALIFY row_number() OVER arrival > 1
