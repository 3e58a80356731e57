-- The three headline values side by side, for days that have any.
SELECT user_id, date,
       max(value) FILTER (metric = 'steps') AS steps,
       max(value) FILTER (metric = 'resting_hr')::INTEGER AS resting_hr,
       max(value) FILTER (metric = 'minutes_asleep')::INTEGER AS minutes_asleep
FROM @daily_values
WHERE value IS NOT NULL
GROUP BY ALL
