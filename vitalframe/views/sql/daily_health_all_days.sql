WITH weights AS (
    SELECT user_id, date, weight_kg FROM @ranked_weigh_ins WHERE day_rank = 1
), nights AS (
    SELECT * FROM sleep_daily
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date
        ORDER BY minutes_asleep DESC NULLS LAST, minutes_deep DESC NULLS LAST,
                 minutes_rem DESC NULLS LAST, minutes_light DESC NULLS LAST,
                 efficiency DESC NULLS LAST
    ) = 1
)
SELECT user_id, date, weight_kg, steps, resting_hr,
       minutes_asleep, minutes_deep, minutes_rem, minutes_light, efficiency
FROM weights
FULL JOIN (SELECT user_id, date, max(steps) AS steps FROM steps_daily GROUP BY ALL)
    USING (user_id, date)
FULL JOIN (SELECT user_id, date, max(resting_hr) AS resting_hr FROM heart_daily GROUP BY ALL)
    USING (user_id, date)
FULL JOIN nights USING (user_id, date)
