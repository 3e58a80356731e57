WITH pairs AS (
    SELECT user_id, date AS from_date, lead(date) OVER in_order AS to_date,
           lead(weight_kg) OVER in_order - weight_kg AS change_kg
    FROM @daily_weights
    WINDOW in_order AS (PARTITION BY user_id ORDER BY date)
    QUALIFY to_date IS NOT NULL
)
SELECT p.*, count(steps)::INTEGER AS step_days, sum(steps)::BIGINT AS total_steps,
       avg(resting_hr) AS mean_resting_hr, avg(minutes_asleep) AS mean_minutes_asleep
FROM pairs p
LEFT JOIN @daily_signals s ON s.user_id = p.user_id AND s.date >= from_date AND s.date < to_date
GROUP BY ALL
