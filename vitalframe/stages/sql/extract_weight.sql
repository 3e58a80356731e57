SELECT user_id, measured_at, weight_kg, grpid, attrib, category, fetched_at
FROM @weight_measures SEMI JOIN @accepted_pulls USING (user_id, feed, fetched_at)
