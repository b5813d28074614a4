WITH RECURSIVE connections AS (
    SELECT 'q' || query_key AS a, 'd' || doc_id AS b
    FROM keyed JOIN opened USING (session_id, search_id)
    GROUP BY ALL
    HAVING count(DISTINCT session_id) >= 2
), edges AS (FROM connections UNION ALL SELECT b, a FROM connections),
labelled(node, cluster_key) USING KEY (node) AS (
    SELECT DISTINCT a, a[2:] FROM connections
    UNION ALL
    SELECT b, min(l.cluster_key)
    FROM labelled l JOIN edges ON a = l.node LEFT JOIN recurring.labelled known ON known.node = b
    WHERE known.node IS NULL OR l.cluster_key < known.cluster_key
    GROUP BY b
)
SELECT if(node ^@ 'q', 'query', 'document') AS member_kind, node[2:] AS member, cluster_key,
       count(*) OVER (PARTITION BY cluster_key) AS cluster_size
FROM labelled
