-- Each local day's last finite weight.
SELECT user_id, date, arg_min(weight_kg, day_rank) AS weight_kg
FROM @ranked_weigh_ins
WHERE isfinite(weight_kg)
GROUP BY ALL
