SELECT date_trunc('month', timezone('UTC', measured_at))::DATE AS month,
       count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, measured_at)) AS key_count,
       count(*) - count(weight_kg) AS null_weights,
       min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at
FROM weigh_ins
GROUP BY ALL
