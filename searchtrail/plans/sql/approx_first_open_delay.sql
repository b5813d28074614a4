WITH delays AS (
    SELECT kind, session_id, s.seq, date_trunc('month', s.ts)::DATE AS search_month,
           min(date_diff('second', s.ts, o.ts)) AS delay
    FROM all_searches s JOIN opened o USING (session_id, search_id)
    WHERE o.ts >= s.ts
    GROUP BY ALL
), ordered AS (SELECT kind, search_month, list(delay ORDER BY delay) AS delays FROM delays GROUP BY ALL)
SELECT kind, search_month, pct, len(delays) AS searches,
       delays[(pct * len(delays) + 99) // 100] AS delay_s
FROM (SELECT *, unnest([50, 90, 99]) AS pct FROM ordered)
