WITH lists AS (
    SELECT query_key, date_trunc('month', ts)::DATE AS search_month, result_docs[1] AS top,
           list_distinct(result_docs) AS docs
    FROM keyed
    WHERE ts IS NOT NULL AND len(result_docs) > 0
    QUALIFY row_number() OVER (PARTITION BY query_key, search_month
                               ORDER BY ts DESC, session_id DESC, seq DESC) = 1
), compared AS (
    SELECT query_key, b.search_month, len(a.docs) AS earlier, len(b.docs) AS later,
           len(list_intersect(a.docs, b.docs)) AS common, a.top <> b.top AS top_changed
    FROM lists a JOIN lists b USING (query_key)
    WHERE b.search_month = a.search_month + INTERVAL 1 MONTH
)
SELECT query_key, search_month, later - common AS added, earlier - common AS removed,
       common / (earlier + later - common) AS overlap, top_changed
FROM compared
