SELECT user_id, start_date + unnest(range(31))::INTEGER AS date FROM @lookback_window
