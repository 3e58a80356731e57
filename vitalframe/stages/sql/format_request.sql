SELECT DISTINCT user_id, feed, start_date, end_date, if(feed = 'weight', 'POST', 'GET') AS method,
       CASE feed
           WHEN 'weight' THEN '/measure'
           WHEN 'sleep' THEN format('/1.2/user/{}/sleep/date/{}.json', user_id, start_date)
           ELSE format('/1/user/{}/activities/{}/date/{}/{}.json',
                       user_id, feed, start_date, end_date)
       END AS path,
       CASE feed WHEN 'weight' THEN 'action=getmeas&meastype=1' END AS form
FROM api_responses
WHERE feed = 'weight'
   OR (feed IN ('steps', 'heart', 'sleep') AND start_date IS NOT NULL AND end_date IS NOT NULL)
