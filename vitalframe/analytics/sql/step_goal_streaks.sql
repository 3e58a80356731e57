WITH goal_days AS (
    SELECT DISTINCT user_id, date FROM steps_daily WHERE steps >= 10000
), starts AS (
    SELECT * FROM goal_days EXCEPT SELECT user_id, date + 1 FROM goal_days
), streaks AS (
    SELECT d.user_id, s.date AS start_date, max(d.date) AS end_date, count(*)::INTEGER AS days,
           sum(steps)::BIGINT AS total_steps
    FROM (FROM @daily_signals WHERE steps >= 10000) d
    ASOF JOIN starts s ON d.user_id = s.user_id AND d.date >= s.date
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, start_date) = 1 AS is_best
FROM streaks
