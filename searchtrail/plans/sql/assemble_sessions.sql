WITH facts AS (
    SELECT file_id, session_seq, kind AS fact FROM logged_searches
    UNION ALL SELECT file_id, session_seq, 'open' FROM logged_opens
    UNION ALL SELECT file_id, session_seq, 'error' FROM logged_errors
    UNION ALL SELECT file_id, session_seq, coalesce(kind || ' link', 'orphan')
    FROM logged_opens LEFT JOIN logged_searches USING (file_id, session_seq, search_id)
)
SELECT file_id, session_seq, start_ts,
       count(*) FILTER (fact = 'quick') AS quick_searches,
       count(*) FILTER (fact = 'card') AS card_searches,
       count(*) FILTER (fact = 'open') AS doc_opens,
       count(*) FILTER (fact = 'quick link') AS quick_links,
       count(*) FILTER (fact = 'card link') AS card_links,
       count(*) FILTER (fact = 'orphan') AS orphan_opens,
       count(*) FILTER (fact = 'error') AS errors
FROM logged_events LEFT JOIN facts USING (file_id, session_seq)
WHERE kind = 'start'
GROUP BY ALL
