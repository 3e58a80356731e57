WITH points AS (
    SELECT user_id, category, measured_at, max(weight_kg) AS kg
    FROM weigh_ins
    WHERE isfinite(weight_kg)
    GROUP BY ALL
), readings AS (
    FROM points WHERE category = 1
), goals AS (
    SELECT g.user_id, g.measured_at AS set_at, g.kg AS goal_kg, r.kg AS start_kg,
           lead(g.measured_at) OVER (PARTITION BY g.user_id ORDER BY g.measured_at) AS replaced_at
    FROM (FROM points WHERE category = 2) g
    ASOF LEFT JOIN readings r ON g.user_id = r.user_id AND g.measured_at >= r.measured_at
)
SELECT g.*, min(r.measured_at) FILTER (
           r.measured_at > set_at AND (r.measured_at < replaced_at) IS NOT FALSE
           AND start_kg IS NOT NULL AND if(goal_kg <= start_kg, r.kg <= goal_kg, r.kg >= goal_kg)
       ) AS reached_at
FROM goals g LEFT JOIN readings r ON r.user_id = g.user_id
GROUP BY ALL
