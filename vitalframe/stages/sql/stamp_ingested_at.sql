SELECT user_id, date, steps, fetched_at AS ingested_at
FROM incoming_steps
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date)
