-- The refreshed view of a store that began empty.
WITH steps_daily AS (FROM incoming_steps LIMIT 0), heart_daily AS (FROM incoming_heart LIMIT 0),
     sleep_daily AS (FROM incoming_sleep LIMIT 0), weigh_ins AS (FROM incoming_weight LIMIT 0)
SELECT * FROM @daily_health_refresh
