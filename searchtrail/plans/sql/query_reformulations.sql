WITH steps AS (
    SELECT session_id, query_key AS from_key, lead(query_key) OVER log_order AS to_key,
           opens IS NULL AND lead(opens) OVER log_order IS NOT NULL AS helped
    FROM keyed LEFT JOIN open_counts USING (session_id, search_id)
    WINDOW log_order AS (PARTITION BY session_id ORDER BY seq)
)
SELECT from_key, to_key, count(*) AS rewrites, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (helped) AS rescued
FROM steps
WHERE from_key <> to_key
GROUP BY ALL
