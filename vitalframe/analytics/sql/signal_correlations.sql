WITH days AS (
    FROM @daily_values WHERE value > 0
), correlated AS (
    SELECT x.user_id, x.metric AS x_metric, y.metric AS y_metric, lag_days,
           count(*)::INTEGER AS days,
           CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
                THEN corr(x.value, y.value) END AS r
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_days FROM days) x
    JOIN days y ON y.user_id = x.user_id AND y.date = x.date + lag_days
    WHERE x.metric <> y.metric AND x.metric <> 'resting_hr' AND y.metric <> 'steps'
    GROUP BY x.user_id, x.metric, y.metric, lag_days
)
SELECT * EXCLUDE (r), if(abs(r) < 1e-9, 0, r) AS correlation FROM correlated WHERE days >= 14
