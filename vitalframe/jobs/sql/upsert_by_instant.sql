SELECT * FROM weigh_ins ANTI JOIN incoming_weight USING (user_id, measured_at)
UNION ALL
SELECT * FROM incoming_weight
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, measured_at)
