-- The pulls in which every response is sound.
SELECT user_id, feed, fetched_at
FROM @response_verdicts
GROUP BY ALL
HAVING count(reason) = 0
