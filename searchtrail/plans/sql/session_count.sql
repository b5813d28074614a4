SELECT count(*) AS sessions FROM logged_sessions
