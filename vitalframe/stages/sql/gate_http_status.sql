SELECT DISTINCT response_id, user_id, feed, http_status,
       if(feed = 'weight', http_status NOT BETWEEN 400 AND 599, http_status = 200) IS TRUE
           AS accepted
FROM api_responses
WHERE feed IN ('steps', 'heart', 'sleep', 'weight')
