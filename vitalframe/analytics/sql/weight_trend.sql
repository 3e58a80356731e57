WITH weights AS (
    SELECT *, date_trunc('quarter', date)::DATE AS quarter_start FROM @daily_weights
), slopes AS (
    SELECT user_id, quarter_start, (count(DISTINCT a.date) + 1)::INTEGER AS weigh_days,
           7 * median((b.weight_kg - a.weight_kg) / (b.date - a.date)) AS slope
    FROM weights a JOIN weights b USING (user_id, quarter_start)
    WHERE a.date < b.date
    GROUP BY ALL
)
SELECT user_id, quarter_start, weigh_days, if(abs(slope) < 1e-9, 0, slope) AS kg_per_week
FROM slopes
WHERE weigh_days >= 5
