WITH baselines AS (
    SELECT user_id, sum(resting_hr) AS total, count(*) AS days
    FROM @daily_signals
    WHERE resting_hr > 0
    GROUP BY ALL
    HAVING count(*) >= 14
), compared AS (
    SELECT *, (resting_hr::BIGINT - 7) * days >= total AS high,
           fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date) AS newest
    FROM incoming_heart JOIN baselines USING (user_id)
)
SELECT user_id, date, min(fetched_at) FILTER (high) AS alerted_at,
       first(resting_hr ORDER BY fetched_at, resting_hr DESC) FILTER (high) AS resting_hr,
       any_value(total / days) AS baseline_hr, bool_or(high AND newest) AS still_high
FROM compared
GROUP BY user_id, date
HAVING bool_or(high)
