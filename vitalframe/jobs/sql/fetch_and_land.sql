SELECT r.user_id, r.feed, r.start_date, r.end_date,
       if(a.response_id IS NULL, 404, a.http_status) AS http_status, a.body
FROM @plan_requests r
LEFT JOIN api_responses a
       ON a.user_id = r.user_id AND a.feed = r.feed
      AND a.start_date IS NOT DISTINCT FROM r.start_date
      AND a.end_date IS NOT DISTINCT FROM r.end_date
QUALIFY row_number() OVER (
    PARTITION BY r.user_id, r.path ORDER BY a.fetched_at DESC, a.response_id DESC
) = 1
