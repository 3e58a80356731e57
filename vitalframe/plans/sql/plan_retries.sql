WITH latest AS (
    SELECT user_id, feed, count(reason) > 0 AND count(*) FILTER (http_status = 401) = 0 AS retry
    FROM @response_verdicts
    GROUP BY user_id, feed, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, feed)
), pulls AS (
    SELECT user_id, feed, DATE '2024-09-15' AS start_date, DATE '2024-10-15' AS end_date
    FROM latest JOIN app_users USING (user_id)
    WHERE retry AND enrolled_on <= end_date AND (withdrawn_on <= end_date) IS NOT TRUE
)
SELECT *, 'GET' AS method,
       format('/1/user/{}/activities/{}/date/{}/{}.json', user_id, feed, start_date, end_date)
           AS path,
       NULL::VARCHAR AS form
FROM pulls
WHERE feed IN ('steps', 'heart')
UNION ALL
SELECT user_id, feed, night, night, 'GET',
       format('/1.2/user/{}/sleep/date/{}.json', user_id, night), NULL
FROM (SELECT *, start_date + unnest(range(31))::INTEGER AS night FROM pulls WHERE feed = 'sleep')
UNION ALL
SELECT user_id, feed, NULL, NULL, 'POST', '/measure', 'action=getmeas&meastype=1'
FROM pulls
WHERE feed = 'weight'
