WITH sourced AS (
    SELECT session_id, o.seq AS open_seq, max(s.seq) AS search_seq, doc_id
    FROM opened o JOIN all_searches s USING (session_id, search_id)
    WHERE s.seq < o.seq
    GROUP BY ALL
)
SELECT sourced.*, count(*) AS searches_since
FROM sourced JOIN all_searches USING (session_id)
WHERE seq > search_seq AND seq < open_seq
GROUP BY ALL
