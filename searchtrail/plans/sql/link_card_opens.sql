SELECT session_id, s.seq, search_id, count(doc_id) AS opens,
       coalesce(string_agg(doc_id, ' ' ORDER BY o.seq), '') AS opened_docs
FROM cards s LEFT JOIN opened o USING (session_id, search_id)
GROUP BY ALL
