SELECT user_id, date, resting_hr, avg(resting_hr) OVER earlier AS baseline_hr,
       (count(resting_hr) OVER earlier)::INTEGER AS baseline_days, steps, minutes_asleep
FROM @daily_signals
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 14
    AND (resting_hr::BIGINT - 7) * baseline_days >= sum(resting_hr) OVER earlier
