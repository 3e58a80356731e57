WITH active AS @lookback_window
SELECT user_id, feed, start_date, end_date, 'GET' AS method,
       format('/1/user/{}/activities/{}/date/{}/{}.json', user_id, feed, start_date, end_date)
           AS path,
       NULL::VARCHAR AS form
FROM (SELECT *, unnest(['steps', 'heart']) AS feed FROM active)
UNION ALL
SELECT user_id, 'sleep', date, date, 'GET',
       format('/1.2/user/{}/sleep/date/{}.json', user_id, date), NULL
FROM @day_fanout
UNION ALL
SELECT user_id, 'weight', NULL, NULL, 'POST', '/measure', 'action=getmeas&meastype=1'
FROM active
