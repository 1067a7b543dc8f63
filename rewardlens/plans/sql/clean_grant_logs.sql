SELECT * FROM latest_logs
