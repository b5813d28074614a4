SELECT session_id, s.seq AS search_seq, o.seq AS open_seq, open_date, doc_id
FROM quick s JOIN opened o USING (session_id, search_id)
