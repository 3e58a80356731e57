WITH staged AS (
    SELECT *, minutes_deep::BIGINT + minutes_light + minutes_rem + minutes_wake AS minutes
    FROM sleep_daily
    WHERE minutes > 0 AND least(minutes_deep, minutes_light, minutes_rem, minutes_wake) >= 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date
        ORDER BY minutes_deep DESC, minutes_light DESC, minutes_rem DESC, minutes_wake DESC
    ) = 1
)
SELECT user_id, date_trunc('month', date)::DATE AS month,
       count(*)::INTEGER AS nights, count(minutes)::INTEGER AS staged_nights,
       sum(minutes_deep) / sum(minutes) AS deep_share,
       sum(minutes_light) / sum(minutes) AS light_share,
       sum(minutes_rem) / sum(minutes) AS rem_share,
       sum(minutes_wake) / sum(minutes) AS wake_share
FROM (SELECT DISTINCT user_id, date FROM sleep_daily) LEFT JOIN staged USING (user_id, date)
GROUP BY ALL
