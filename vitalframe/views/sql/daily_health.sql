SELECT user_id, date, weight_kg, steps, resting_hr,
       minutes_asleep, minutes_deep, minutes_rem, minutes_light, efficiency
FROM @ranked_weigh_ins
LEFT JOIN steps_daily USING (user_id, date)
LEFT JOIN heart_daily USING (user_id, date)
LEFT JOIN sleep_daily USING (user_id, date)
WHERE day_rank = 1
