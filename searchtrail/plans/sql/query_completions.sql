WITH offers AS (
    SELECT *, left(query_key, unnest(generate_series(1, least(length(query_key), 10)))) AS typed
    FROM (SELECT query_key, count(DISTINCT session_id) AS sessions FROM keyed GROUP BY ALL)
    WHERE sessions >= 2
)
SELECT typed, (row_number() OVER (PARTITION BY typed ORDER BY sessions DESC, query_key))::INT AS place,
       query_key, sessions
FROM offers
QUALIFY place <= 3
