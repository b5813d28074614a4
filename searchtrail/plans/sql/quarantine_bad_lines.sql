SELECT file_id, session_seq, line_no, code, line, dropped FROM logged_errors
