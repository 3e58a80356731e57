WITH days AS (
    SELECT * FROM incoming_steps
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY fetched_at DESC, steps DESC) = 1
)
SELECT user_id, date_trunc('week', date)::DATE AS week_start, count(*)::INTEGER AS step_days,
       sum(steps)::BIGINT AS total_steps, (count(*) FILTER (steps >= 10000))::INTEGER AS goal_days,
       max(fetched_at) AS last_fetched_at
FROM days
GROUP BY ALL
