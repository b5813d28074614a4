SELECT file_id, session_seq, line_no, line FROM logged_lines
