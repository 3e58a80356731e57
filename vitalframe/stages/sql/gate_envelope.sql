SELECT response_id, user_id, coalesce(reason = 'content', true) AS accepted
FROM @response_verdicts
WHERE feed = 'weight' AND reason IS DISTINCT FROM 'http_status'
