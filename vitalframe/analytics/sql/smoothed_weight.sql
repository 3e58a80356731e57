WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date) AS place FROM @daily_weights
), trend AS (
    SELECT *, weight_kg AS trend_kg FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, pow(0.9, n.date - t.date) * t.trend_kg
                + (1 - pow(0.9, n.date - t.date)) * n.weight_kg
    FROM trend t JOIN numbered n ON n.user_id = t.user_id AND n.place = t.place + 1
)
SELECT user_id, date, weight_kg, trend_kg FROM trend
