SELECT ['month_collection', 'month', 'collection', 'total'][grouping(open_month, collection) + 1]
           AS grain,
       open_month, collection, count(*) AS opens, count(DISTINCT doc_id) AS documents,
       count(DISTINCT session_id) AS sessions
FROM (SELECT *, date_trunc('month', open_date)::DATE AS open_month,
             split_part(doc_id, '_', 1) AS collection FROM opened)
GROUP BY CUBE (open_month, collection)
