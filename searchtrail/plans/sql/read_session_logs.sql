SELECT file_id, session_seq, text FROM logged_sessions
