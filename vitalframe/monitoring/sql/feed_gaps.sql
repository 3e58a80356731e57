SELECT user_id, feed, date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - date - 1)::INTEGER AS gap_days, date + 1 < DATE '2024-09-07' AS needs_backfill
FROM (
    SELECT *, lead(date) OVER (PARTITION BY user_id, feed ORDER BY date) AS next_date
    FROM @daily_values
)
WHERE next_date > date + 1
