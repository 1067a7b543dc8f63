SELECT * EXCLUDE (first_id) FROM grant_log WHERE first_id IN (SELECT id FROM latest_logs)
