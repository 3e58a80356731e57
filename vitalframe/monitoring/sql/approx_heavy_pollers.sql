SELECT day, user_id, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_rows
FROM (SELECT timezone('UTC', fetched_at)::DATE AS day, user_id FROM api_responses)
GROUP BY day, user_id
QUALIFY estimated_rows * 50 >= day_rows
