WITH batches AS @extract_weight
SELECT * FROM weigh_ins ANTI JOIN batches USING (user_id, measured_at)
UNION ALL
SELECT * FROM batches QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, measured_at)
