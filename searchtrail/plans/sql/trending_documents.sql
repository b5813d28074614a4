WITH daily AS (SELECT doc_id, open_date, count(*) AS opens FROM opened GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(p.opens), 0)::BIGINT FROM daily p
               WHERE p.doc_id = d.doc_id AND d.open_date - p.open_date BETWEEN 1 AND 7) AS prior_opens
    FROM daily d
    WHERE open_date IS NOT NULL AND opens >= 5
)
SELECT *, opens / (nullif(prior_opens, 0) / 7) AS lift FROM compared WHERE 7 * opens >= 3 * prior_opens
