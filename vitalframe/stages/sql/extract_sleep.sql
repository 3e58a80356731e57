SELECT * EXCLUDE (response_id, feed, fetched_at), fetched_at
FROM @sleep_summaries SEMI JOIN @accepted_pulls USING (user_id, feed, fetched_at)
