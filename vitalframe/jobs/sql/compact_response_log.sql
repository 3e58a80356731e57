WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_id, feed, start_date, end_date ORDER BY fetched_at, response_id
           ) - row_number() OVER (
               PARTITION BY user_id, feed, start_date, end_date, http_status, body
               ORDER BY fetched_at, response_id
           ) AS run
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS response_id,
       user_id, feed, start_date, end_date, http_status,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS fetches, strlen(body) AS body_bytes
FROM numbered
GROUP BY user_id, feed, start_date, end_date, http_status, body, run
