WITH ranks AS (
    SELECT session_id, seq, 1 / min(position) AS reciprocal
    FROM result_entries
    WHERE kind = 'quick' AND was_opened
    GROUP BY ALL
), shares AS (
    SELECT query_key, count(*) / sum(count(*)) OVER (PARTITION BY query_key) AS p
    FROM keyed JOIN opened USING (session_id, search_id)
    GROUP BY query_key, doc_id
), entropies AS (SELECT query_key, sum(p * log2(1 / p)) AS open_entropy FROM shares GROUP BY ALL)
SELECT query_key, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (opens IS NULL) AS abandoned,
       avg(coalesce(reciprocal, 0)) AS reciprocal_rank, open_entropy
FROM keyed
LEFT JOIN open_counts USING (session_id, search_id)
LEFT JOIN ranks USING (session_id, seq)
LEFT JOIN entropies USING (query_key)
GROUP BY ALL
