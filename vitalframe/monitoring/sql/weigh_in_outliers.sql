WITH finite AS (
    SELECT *, date_trunc('month', date) AS month FROM @ranked_weigh_ins WHERE isfinite(weight_kg)
), medians AS (
    SELECT user_id, month, list(weight_kg ORDER BY weight_kg)[(count(*) + 1) // 2] AS median_kg
    FROM finite
    GROUP BY user_id, month
    HAVING count(*) >= 5
)
SELECT user_id, measured_at, grpid, weight_kg, median_kg,
       CASE WHEN weight_kg > 1.25 * median_kg THEN 'high'
            WHEN weight_kg < 0.75 * median_kg THEN 'low' END AS direction
FROM finite JOIN medians USING (user_id, month)
WHERE direction IS NOT NULL
