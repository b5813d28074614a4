WITH RECURSIVE reached(doc_id, hops, next_doc_id) USING KEY (doc_id) AS (
    SELECT DISTINCT doc_id, 0, NULL::VARCHAR FROM visits WHERE doc_id = 'ACC_45616'
    UNION ALL
    SELECT s.doc_id, min(r.hops) + 1, min(r.doc_id)
    FROM reading_steps s JOIN reached r ON r.doc_id = s.next_doc_id
    WHERE s.doc_id NOT IN (SELECT doc_id FROM recurring.reached)
    GROUP BY s.doc_id
)
FROM (SELECT DISTINCT doc_id FROM visits) LEFT JOIN reached USING (doc_id)
