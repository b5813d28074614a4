-- A gap is a place for one character: where the key has one (width 1) or between two (width 0).
WITH counts AS (
    SELECT query_key, count(*) AS searches, bool_or(failed) AS failed,
           bool_or(len(result_docs) > 0) AS works
    FROM keyed
    GROUP BY ALL
), gaps AS (
    SELECT *, md5(left(query_key, n) || chr(10) || substr(query_key, n + 1 + width)) AS gap
    FROM (SELECT *, unnest(generate_series(0, length(query_key) - width)) AS n
          FROM (SELECT *, unnest([0, 1]) AS width FROM counts WHERE failed OR searches > 1))
)
SELECT f.query_key, s.query_key AS suggestion, f.searches, s.searches AS suggestion_searches
FROM gaps f JOIN gaps s USING (gap)
WHERE f.failed AND s.works AND s.searches > f.searches AND f.width + s.width > 0
QUALIFY row_number() OVER (PARTITION BY f.query_key ORDER BY s.searches DESC, s.query_key) = 1
