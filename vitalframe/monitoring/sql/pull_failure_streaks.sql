WITH pulls AS (
    SELECT user_id, feed, fetched_at,
           bool_or(coalesce(http_status >= 400, true)) AS failed,
           bool_or(http_status IS NOT DISTINCT FROM 401) AS unauthorized
    FROM api_responses
    GROUP BY ALL
)
SELECT bad.user_id, bad.feed,
       min(bad.fetched_at) AS first_failed_at, max(bad.fetched_at) AS last_failed_at,
       count(*) AS failed_pulls, count(*) FILTER (bad.unauthorized) AS unauthorized_pulls,
       good.fetched_at AS recovered_at
FROM (FROM pulls WHERE failed) bad
ASOF LEFT JOIN (FROM pulls WHERE NOT failed) good
    ON bad.user_id = good.user_id AND bad.feed = good.feed AND bad.fetched_at < good.fetched_at
GROUP BY ALL
HAVING count(*) >= 2
