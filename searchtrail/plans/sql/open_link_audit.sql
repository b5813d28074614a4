WITH links AS (
    SELECT session_id, o.seq, open_date, count(*) FILTER (kind = 'quick') > 0 AS by_quick,
           count(*) FILTER (kind = 'card') > 0 AS by_card,
           bool_or(list_contains(result_docs, doc_id)) AS listed
    FROM opened o LEFT JOIN all_searches USING (session_id, search_id)
    GROUP BY ALL
)
SELECT open_date, count(*) AS opens, count(*) FILTER (by_quick AND NOT by_card) AS quick_only,
       count(*) FILTER (by_card AND NOT by_quick) AS card_only,
       count(*) FILTER (by_quick AND by_card) AS both_kinds,
       count(*) FILTER (NOT by_quick AND NOT by_card) AS orphans,
       count(*) FILTER (NOT listed) AS off_list
FROM links
GROUP BY ALL
