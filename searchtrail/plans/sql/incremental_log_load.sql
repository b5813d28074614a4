SELECT file_id, date_trunc('month', landed_at)::DATE AS load_month,
       (SELECT count(*) FROM logged_sessions s WHERE s.file_id = f.file_id) AS sessions,
       (SELECT count(*) FROM logged_searches s WHERE s.file_id = f.file_id) AS searches,
       (SELECT count(*) FROM logged_opens o WHERE o.file_id = f.file_id) AS opens
FROM log_files f
