WITH placed AS (
    SELECT feed, http_status,
           to_timestamp((floor(epoch(fetched_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM (SELECT DISTINCT response_id, feed, fetched_at, http_status FROM api_responses)
)
SELECT feed, window_start, count(*) AS responses,
       count(*) FILTER (coalesce(http_status >= 400, true)) AS failed,
       count(*) FILTER (http_status = 429) AS throttled, failed / responses AS failure_rate
FROM placed
GROUP BY feed, window_start
