-- The archive without its repeated rows.
quick AS (
    SELECT DISTINCT *, trim(regexp_replace(lower(query_text), '[\s\v]+', ' ', 'g'), ' ') AS query_key,
           len(result_docs) = 0 AND search_id <> 'NO_ID' AS failed
    FROM quick_events
),
keyed AS (FROM quick WHERE query_key <> ''),
cards AS (SELECT DISTINCT * FROM card_events),
card_values AS (SELECT session_id, seq, ts, result_docs, unnest(params, recursive := true) FROM cards),
opened AS (
    SELECT DISTINCT o.*, coalesce(ts, start_ts) AS open_ts, open_ts::DATE AS open_date
    FROM open_events o LEFT JOIN session_heads USING (session_id)
),
open_counts AS (SELECT session_id, search_id, count(*) AS opens FROM opened GROUP BY ALL),
visits AS (SELECT DISTINCT session_id, doc_id FROM open_events),
all_searches AS (
    SELECT 'quick' AS kind, * FROM quick UNION ALL BY NAME SELECT 'card' AS kind, * FROM cards
),
all_events AS (
    SELECT kind, session_id, seq, ts, search_id, NULL AS doc_id FROM all_searches
    UNION ALL SELECT 'open', session_id, seq, ts, search_id, doc_id FROM opened
),
result_entries AS (
    SELECT e.*, o.doc_id IS NOT NULL AS was_opened
    FROM (SELECT kind, session_id, seq, ts, search_id, query_key, unnest(result_docs) AS doc_id,
                 generate_subscripts(result_docs, 1)::INT AS position FROM all_searches) e
    LEFT JOIN (SELECT DISTINCT session_id, search_id, doc_id FROM opened) o
        USING (session_id, search_id, doc_id)
),
archived_daily_opens AS (
    SELECT open_date, doc_id, count(*) AS opens
    FROM opened JOIN quick USING (session_id, search_id)
    GROUP BY ALL
),
reading_steps AS (
    SELECT doc_id, lead(doc_id) OVER (PARTITION BY session_id ORDER BY seq) AS next_doc_id
    FROM opened
    QUALIFY doc_id <> next_doc_id
)
