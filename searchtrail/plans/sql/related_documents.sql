WITH sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS sessions FROM visits),
pairs AS (
    SELECT a.doc_id, b.doc_id AS related_doc_id, a.sessions + b.sessions AS summed, count(*) AS shared
    FROM sized a JOIN sized b USING (session_id)
    WHERE a.doc_id <> b.doc_id
    GROUP BY ALL
)
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY shared DESC, related_doc_id))::INT AS place,
       related_doc_id, shared AS shared_sessions, shared / (summed - shared) AS overlap
FROM pairs
WHERE shared >= 2
QUALIFY place <= 5
