SELECT session_id, seq, open_ts AS ts, opened.ts IS NULL AS ts_imputed, search_id, doc_id FROM opened
