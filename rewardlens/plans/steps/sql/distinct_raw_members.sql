SELECT min(id) AS id, * EXCLUDE (id) FROM user_logs GROUP BY ALL
