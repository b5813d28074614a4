SELECT doc_id, count(*) AS shown, count(*) FILTER (was_opened) AS opened,
       avg(was_opened::INT) AS open_rate, avg(position) AS mean_position
FROM (SELECT session_id, seq, doc_id, was_opened, min(position) AS position
      FROM result_entries WHERE kind = 'quick' GROUP BY ALL)
GROUP BY ALL
