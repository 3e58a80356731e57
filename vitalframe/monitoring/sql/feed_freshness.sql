WITH stored AS (
    SELECT user_id, feed, max(date) AS last_data_date FROM @daily_values GROUP BY ALL
    UNION ALL
    SELECT user_id, 'weight', max(date) FROM @ranked_weigh_ins GROUP BY ALL
), pulls AS (
    SELECT user_id, feed, fetched_at, bool_and(http_status IS NOT DISTINCT FROM 200) AS ok
    FROM api_responses
    GROUP BY ALL
)
SELECT user_id, feed, last_data_date, (DATE '2024-10-15' - last_data_date)::INTEGER AS days_behind,
       max(fetched_at) AS last_pull_at, max(fetched_at) FILTER (ok) AS last_ok_at
FROM (SELECT user_id, unnest(['steps', 'heart', 'sleep', 'weight']) AS feed FROM app_users)
LEFT JOIN stored USING (user_id, feed)
LEFT JOIN pulls USING (user_id, feed)
GROUP BY ALL
