WITH stored AS @daily_values, wanted AS (
    SELECT user_id, feed,
           unnest(generate_series(enrolled_on - 30, DATE '2024-09-06', INTERVAL 1 DAY))::DATE
               AS date
    FROM app_users JOIN (SELECT DISTINCT user_id, feed FROM stored) USING (user_id)
    WHERE withdrawn_on IS NULL OR withdrawn_on > DATE '2024-10-07'
), missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY user_id, feed ORDER BY date)::INTEGER AS run
    FROM wanted ANTI JOIN stored USING (user_id, feed, date)
), pieces AS (
    SELECT *, (date - min(date) OVER (PARTITION BY user_id, feed, run))
              // if(feed = 'sleep', 1, 31) AS piece
    FROM missing
)
SELECT user_id, feed, min(date) AS start_date, max(date) AS end_date,
       if(feed = 'sleep',
          format('/1.2/user/{}/sleep/date/{}.json', user_id, min(date)),
          format('/1/user/{}/activities/{}/date/{}/{}.json', user_id, feed, min(date), max(date))
       ) AS path
FROM pieces
GROUP BY user_id, feed, run, piece
