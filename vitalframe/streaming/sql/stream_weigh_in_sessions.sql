WITH readings AS (
    SELECT user_id, measured_at, max(weight_kg) AS kg,
           epoch_us(measured_at)
           - epoch_us(lag(measured_at) OVER (PARTITION BY user_id ORDER BY measured_at)) AS pause
    FROM weigh_ins
    WHERE isfinite(weight_kg)
    GROUP BY user_id, measured_at
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 600000000)
              OVER (PARTITION BY user_id ORDER BY measured_at) AS visit
    FROM readings
)
SELECT user_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
       min(kg) AS min_kg, max(kg) AS max_kg, arg_max(kg, measured_at) AS last_kg
FROM numbered
GROUP BY user_id, visit
