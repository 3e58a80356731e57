WITH days AS (
    SELECT user_id, date, list(feed) AS feeds
    FROM (
        SELECT user_id, date, feed FROM @daily_values
        UNION
        SELECT user_id, date, 'weight' FROM @ranked_weigh_ins
    )
    GROUP BY ALL
)
SELECT date_trunc('month', date)::DATE AS month,
       list_contains(feeds, 'steps') AS has_steps, list_contains(feeds, 'heart') AS has_heart,
       list_contains(feeds, 'sleep') AS has_sleep, list_contains(feeds, 'weight') AS has_weight,
       count(*) AS user_days, count(DISTINCT user_id) AS users
FROM days
GROUP BY ALL
