SELECT session_id, s.seq AS search_seq, o.seq AS open_seq, doc_id,
       list_position(result_docs, doc_id) AS position
FROM quick s JOIN opened o USING (session_id, search_id)
