SELECT array_to_string(list_sort(list_distinct(codes)), ' ') AS field_set, count(*) AS cards,
       count(*) FILTER (list_unique(codes) < len(codes)) AS multi_valued,
       count(*) FILTER (len(result_docs) = 0 AND search_id <> 'NO_ID') AS found_nothing,
       count(opens) AS with_open
FROM (SELECT *, [p.field_code FOR p IN params] AS codes FROM cards)
LEFT JOIN open_counts USING (session_id, search_id)
GROUP BY ALL
