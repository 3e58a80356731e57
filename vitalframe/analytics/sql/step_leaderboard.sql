WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, user_id,
           sum(steps)::BIGINT AS total_steps, count(*)::INTEGER AS step_days
    FROM @daily_signals
    WHERE steps IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY total_steps DESC, user_id)::INTEGER
           AS place,
       user_id, total_steps, step_days
FROM weeks
QUALIFY place <= 10
