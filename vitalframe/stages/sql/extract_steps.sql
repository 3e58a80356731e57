SELECT user_id, date, value AS steps, fetched_at
FROM @series_items SEMI JOIN @accepted_pulls USING (user_id, feed, fetched_at)
WHERE feed = 'steps' AND dated AND value IS NOT NULL
