SELECT user_id, feed, fetched_at AS last_seen_at,
       lead(fetched_at) OVER (PARTITION BY user_id, feed ORDER BY fetched_at) AS resumed_at
FROM (SELECT DISTINCT user_id, feed, fetched_at FROM api_responses WHERE http_status = 200)
QUALIFY coalesce(resumed_at, (SELECT max(fetched_at) FROM api_responses))
        > fetched_at + INTERVAL 72 HOURS
