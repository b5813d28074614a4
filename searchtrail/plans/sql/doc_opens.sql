SELECT file_id, session_seq, seq, ts, ts_imputed, search_id, doc_id FROM logged_opens
