WITH member_months AS (
    SELECT user_id, date_trunc('month', enrolled_on)::DATE AS cohort_month,
           unnest(generate_series(cohort_month, DATE '2024-09-01', INTERVAL 1 MONTH)) AS month
    FROM app_users
), active AS (
    SELECT DISTINCT user_id, date_trunc('month', date) AS month, true AS walked
    FROM steps_daily JOIN app_users USING (user_id)
    WHERE steps > 0 AND date >= enrolled_on
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS cohort_users, count(walked) AS active_users,
       count(walked) / count(*) AS retention
FROM member_months LEFT JOIN active USING (user_id, month)
GROUP BY ALL
