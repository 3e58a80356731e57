WITH weeks AS (
    SELECT user_id, date_trunc('week', date)::DATE AS week_start,
           count(steps)::INTEGER AS step_days, sum(steps)::BIGINT AS total_steps,
           avg(resting_hr) AS mean_resting_hr, avg(minutes_asleep) AS mean_minutes_asleep,
           count(weight_kg)::INTEGER AS weigh_days, avg(weight_kg) AS mean_weight_kg
    FROM @daily_signals FULL JOIN @daily_weights USING (user_id, date)
    GROUP BY ALL
)
SELECT w.user_id, w.week_start, w.step_days, w.total_steps, p.total_steps AS previous_total_steps,
       w.mean_resting_hr, w.mean_minutes_asleep, w.weigh_days, w.mean_weight_kg
FROM weeks w LEFT JOIN weeks p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7
