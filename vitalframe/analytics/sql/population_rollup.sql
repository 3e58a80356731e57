WITH days AS (
    SELECT *, coalesce(strftime(enrolled_on, '%Y-%m'), 'unknown') AS enrolled,
           strftime(date, '%Y-%m') AS period
    FROM @daily_signals LEFT JOIN app_users USING (user_id)
)
SELECT coalesce(enrolled, 'all') AS cohort, coalesce(period, 'all') AS month,
       count(DISTINCT user_id) AS users, count(*) AS user_days, avg(steps) AS mean_steps,
       avg(resting_hr) AS mean_resting_hr, avg(minutes_asleep) AS mean_minutes_asleep
FROM days
GROUP BY CUBE (enrolled, period)
