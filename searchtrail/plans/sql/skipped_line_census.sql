SELECT regexp_extract(line, '^[A-Za-z_]*') AS line_kind, count(*) AS line_count,
       count(DISTINCT (file_id, session_seq)) AS sessions, min(landed_at) AS first_landed_at
FROM line_roles JOIN log_files USING (file_id)
WHERE line_no > 1 AND NOT in_block
GROUP BY ALL
