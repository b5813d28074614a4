WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, query_key, doc_id, position, was_opened, 0.5::DOUBLE AS e, 0.5::DOUBLE AS a
    FROM result_entries
    WHERE kind = 'quick' AND query_key <> ''
    UNION ALL
    SELECT iteration + 1, query_key, doc_id, position, was_opened,
           avg(if(was_opened, 1, e * (1 - a) / (1 - e * a))) OVER (PARTITION BY position),
           avg(if(was_opened, 1, a * (1 - e) / (1 - e * a))) OVER (PARTITION BY query_key, doc_id)
    FROM fitted
    WHERE iteration < 10
)
SELECT position, count(*) AS shown, any_value(e) AS examination
FROM fitted
WHERE iteration = 10
GROUP BY ALL
