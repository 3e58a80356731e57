WITH latest AS (
    SELECT * FROM incoming_weight
    WHERE measured_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id)
), spans AS (
    SELECT user_id, fetched_at, min(measured_at) AS first_at, max(measured_at) AS last_at
    FROM latest
    GROUP BY ALL
)
SELECT user_id, measured_at, count(*) AS stored_rows,
       max(weight_kg) FILTER (isfinite(weight_kg)) AS weight_kg, fetched_at AS checked_at
FROM weigh_ins JOIN spans USING (user_id) ANTI JOIN latest USING (user_id, measured_at)
WHERE measured_at BETWEEN first_at AND last_at
GROUP BY user_id, measured_at, fetched_at
