SELECT DISTINCT response_id, user_id, start_date,
       response_id IN (SELECT response_id FROM @sleep_summaries) AS has_night
FROM api_responses
WHERE feed = 'sleep' AND http_status = 200
