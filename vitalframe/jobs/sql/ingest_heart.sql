WITH batches AS @extract_heart
SELECT * FROM heart_daily ANTI JOIN batches USING (user_id, date)
UNION ALL
SELECT * FROM batches QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date)
