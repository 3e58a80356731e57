SELECT * FROM @latest_per_day ORDER BY user_id, date DESC
