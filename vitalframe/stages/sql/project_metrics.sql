SELECT 'steps' AS feed, user_id, date, steps FROM steps_daily
UNION ALL BY NAME
SELECT 'heart' AS feed, user_id, date, resting_hr FROM heart_daily
UNION ALL BY NAME
SELECT 'sleep' AS feed, user_id, date,
       minutes_asleep, minutes_deep, minutes_rem, minutes_light, efficiency
FROM sleep_daily
