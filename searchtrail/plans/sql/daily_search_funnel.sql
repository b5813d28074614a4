SELECT ts::DATE AS search_date, kind, count(*) AS searches,
       count(*) FILTER (search_id <> 'NO_ID') AS answered,
       count(*) FILTER (search_id <> 'NO_ID' AND len(result_docs) > 0) AS with_results,
       count(opens) FILTER (search_id <> 'NO_ID' AND len(result_docs) > 0) AS with_open
FROM all_searches LEFT JOIN open_counts USING (session_id, search_id)
GROUP BY ALL
