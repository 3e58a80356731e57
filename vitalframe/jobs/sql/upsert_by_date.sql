SELECT * FROM sleep_daily ANTI JOIN incoming_sleep USING (user_id, date)
UNION ALL
SELECT * FROM incoming_sleep QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date)
