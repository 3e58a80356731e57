WITH counting AS (
    SELECT * FROM incoming_weight
    WHERE isfinite(weight_kg)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, measured_at
        ORDER BY fetched_at DESC, grpid DESC NULLS LAST, weight_kg DESC
    ) = 1
)
SELECT user_id, measured_at, weight_kg, lag(measured_at) OVER in_order AS previous_measured_at,
       lag(weight_kg) OVER in_order AS previous_weight_kg
FROM counting
WINDOW in_order AS (PARTITION BY user_id ORDER BY measured_at)
QUALIFY lead(measured_at) OVER in_order IS NULL
