SELECT file_id, session_seq, seq, kind, block FROM logged_blocks
