SELECT * FROM heart_daily ANTI JOIN incoming_heart USING (user_id, date)
UNION ALL
SELECT * FROM incoming_heart QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date)
