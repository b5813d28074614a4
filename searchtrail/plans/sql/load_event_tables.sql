WITH stored AS (
    SELECT file_id, session_seq, 'session_starts' AS table_name FROM logged_sessions
    UNION ALL SELECT file_id, session_seq, kind || '_searches' FROM logged_searches
    UNION ALL SELECT file_id, session_seq, 'card_params' FROM logged_params
    UNION ALL SELECT file_id, session_seq, 'doc_opens' FROM logged_opens
    UNION ALL SELECT file_id, session_seq, 'search_results' FROM logged_searches, unnest(result_docs)
)
SELECT table_name, start_ts::DATE AS session_date, count(*) AS row_count
FROM stored JOIN logged_events USING (file_id, session_seq)
WHERE kind = 'start'
GROUP BY ALL
