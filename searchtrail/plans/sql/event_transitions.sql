WITH ids AS (SELECT session_id FROM all_events UNION SELECT session_id FROM session_heads),
path AS (
    SELECT kind AS from_kind,
           lead(kind, 1, 'end') OVER (PARTITION BY session_id ORDER BY seq NULLS FIRST, kind) AS to_kind
    FROM (SELECT session_id, seq, kind FROM all_events
          UNION ALL SELECT session_id, NULL, 'start' FROM ids)
)
SELECT from_kind, to_kind, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS share
FROM path
GROUP BY from_kind, to_kind
