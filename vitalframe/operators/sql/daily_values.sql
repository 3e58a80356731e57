-- Each day's greatest headline value per daily feed; null if the day has only nulls.
SELECT user_id, date, feed, metric, max(value) AS value
FROM (
    SELECT user_id, date, 'steps' AS feed, 'steps' AS metric, steps AS value FROM steps_daily
    UNION ALL
    SELECT user_id, date, 'heart', 'resting_hr', resting_hr FROM heart_daily
    UNION ALL
    SELECT user_id, date, 'sleep', 'minutes_asleep', minutes_asleep FROM sleep_daily
)
GROUP BY ALL
