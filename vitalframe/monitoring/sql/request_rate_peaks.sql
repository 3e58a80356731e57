WITH requests AS (
    SELECT DISTINCT response_id, user_id, if(feed = 'weight', 'scale', 'tracker') AS service,
           fetched_at, http_status
    FROM api_responses
), loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id, service ORDER BY epoch_us(fetched_at)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    ) AS hour_load
    FROM requests
)
SELECT user_id, service, count(*) AS requests, count(*) FILTER (http_status = 429) AS throttled,
       max(hour_load) AS peak_requests,
       first(fetched_at ORDER BY hour_load DESC, fetched_at) AS peak_at
FROM loads
GROUP BY ALL
