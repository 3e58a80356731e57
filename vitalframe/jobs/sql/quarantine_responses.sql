SELECT response_id, user_id, feed, fetched_at, http_status, reason,
       count(*) OVER (PARTITION BY user_id, feed, fetched_at) AS pull_responses
FROM @response_verdicts
QUALIFY reason IS NOT NULL
