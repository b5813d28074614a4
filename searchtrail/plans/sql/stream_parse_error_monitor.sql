SELECT f.folder, f.landed_at::DATE AS landed_date, count(DISTINCT file_id) AS file_count,
       count(session_seq) AS sessions, count(n) AS bad_sessions,
       coalesce(sum(n), 0)::BIGINT AS errors,
       count(n) >= 2 AND 5 * count(n) > count(session_seq) AS alert
FROM log_files f
LEFT JOIN logged_sessions USING (file_id)
LEFT JOIN (SELECT file_id, session_seq, count(*) AS n FROM logged_errors GROUP BY ALL)
    USING (file_id, session_seq)
GROUP BY ALL
