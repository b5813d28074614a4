SELECT file_id, session_seq, seq, ts, search_id, coalesce(params, '') AS params,
       array_to_string(result_docs, ' ') AS results, terminated
FROM logged_searches
LEFT JOIN (
    SELECT file_id, session_seq, seq,
           string_agg(field || ' ' || value, chr(10) ORDER BY field, line_no) AS params
    FROM logged_params
    GROUP BY ALL
) USING (file_id, session_seq, seq)
WHERE kind = 'card'
