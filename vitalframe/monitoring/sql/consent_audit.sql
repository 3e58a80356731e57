WITH responses AS (
    SELECT *, timezone('UTC', fetched_at)::DATE AS day,
           CASE WHEN enrolled_on IS NULL THEN 'unlisted'
                WHEN day >= withdrawn_on THEN 'withdrawn'
                WHEN day < enrolled_on THEN 'not_enrolled' END AS breach
    FROM api_responses LEFT JOIN app_users USING (user_id)
)
SELECT user_id, feed, breach, count(DISTINCT fetched_at) AS pulls,
       count(DISTINCT fetched_at) FILTER (http_status = 200) AS answered_pulls,
       min(fetched_at) AS first_pull_at, max(fetched_at) AS last_pull_at
FROM responses
WHERE breach IS NOT NULL
GROUP BY ALL
