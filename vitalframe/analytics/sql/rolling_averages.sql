SELECT user_id, metric, date, value,
       (count(*) OVER week)::INTEGER AS days_7, avg(value) OVER week AS mean_7,
       (count(*) OVER four_weeks)::INTEGER AS days_28, avg(value) OVER four_weeks AS mean_28
FROM @daily_values
WHERE value IS NOT NULL
WINDOW week AS (PARTITION BY user_id, metric ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY user_id, metric ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
