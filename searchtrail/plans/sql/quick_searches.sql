SELECT file_id, session_seq, seq, ts, search_id, regexp_extract(line, '(?s)\{(.*)\}', 1) AS query,
       array_to_string(result_docs, ' ') AS results
FROM logged_searches
WHERE kind = 'quick'
