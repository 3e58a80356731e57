SELECT response_id, user_id, count(*) AS body_weights FROM @strict_cast GROUP BY ALL
