SELECT s.user_id, s.date, s.value AS steps, w.weight_kg, w.date AS weighed_on,
       (s.date - w.date)::INTEGER AS weight_age_days
FROM (FROM @daily_values WHERE feed = 'steps') s
ASOF LEFT JOIN @daily_weights w ON s.user_id = w.user_id AND s.date >= w.date
