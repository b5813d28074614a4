SELECT file_id, session_seq, seq, kind, search_id,
       generate_subscripts(result_docs, 1)::INT AS position, unnest(result_docs) AS doc_id
FROM logged_searches
