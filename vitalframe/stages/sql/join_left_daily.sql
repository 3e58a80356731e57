SELECT * FROM @daily_health
