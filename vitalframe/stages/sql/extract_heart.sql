SELECT user_id, date, value::INTEGER AS resting_hr, fetched_at
FROM @series_items SEMI JOIN @accepted_pulls USING (user_id, feed, fetched_at)
WHERE feed = 'heart' AND dated AND value IS NOT NULL
