SELECT file_id, session_seq, seq, field,
       (row_number() OVER (PARTITION BY file_id, session_seq, seq, field ORDER BY line_no))::INT
           AS value_no,
       value
FROM logged_params
