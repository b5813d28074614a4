SELECT file_id, session_seq, start_ts FROM logged_events WHERE kind = 'start'
