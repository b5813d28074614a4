WITH RECURSIVE support AS (SELECT greatest(5, count(DISTINCT session_id) / 1000) FROM visits),
occurrences AS (
    SELECT session_id, doc_id AS doc_ids, doc_id AS newest, 1 AS set_size
    FROM visits
    QUALIFY count(*) OVER (PARTITION BY doc_id) >= (FROM support)
    UNION ALL
    SELECT session_id, o.doc_ids || ' ' || doc_id, doc_id, set_size + 1
    FROM occurrences o JOIN visits USING (session_id)
    WHERE doc_id > newest
    QUALIFY count(*) OVER (PARTITION BY o.doc_ids, doc_id) >= (FROM support)
)
SELECT doc_ids, set_size, count(*) AS sessions FROM occurrences WHERE set_size > 1 GROUP BY ALL
