WITH weights AS @daily_weights, legs AS (
    SELECT *, lag(date) OVER in_order AS from_date, lag(weight_kg) OVER in_order AS from_kg
    FROM weights
    WINDOW in_order AS (PARTITION BY user_id ORDER BY date)
    QUALIFY date - from_date BETWEEN 2 AND 30
)
SELECT *, false AS interpolated FROM weights
UNION ALL
SELECT user_id, from_date + step::INTEGER,
       from_kg + (weight_kg - from_kg) * step / (date - from_date), true
FROM (SELECT *, unnest(range(1, date - from_date)) AS step FROM legs)
