SELECT session_id, search_id, count(*) FILTER (kind = 'quick') AS quick_searches,
       count(*) FILTER (kind = 'card') AS card_searches, count(*) FILTER (kind = 'open') AS opens,
       opens * greatest(quick_searches - 1, 0) AS extra_counts
FROM all_events
GROUP BY session_id, search_id
HAVING quick_searches + card_searches >= 2
