SELECT kind, position, count(*) AS shown, count(*) FILTER (was_opened) AS opened,
       avg(was_opened::INT) AS open_rate
FROM result_entries
GROUP BY ALL
