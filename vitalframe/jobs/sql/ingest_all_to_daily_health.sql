-- The updated tables take the stored tables' names for the view's statement.
WITH new_steps AS @ingest_steps, new_heart AS @ingest_heart,
     new_sleep AS @ingest_sleep, new_weight AS @ingest_weight
SELECT * FROM (
    WITH steps_daily AS (FROM new_steps), heart_daily AS (FROM new_heart),
         sleep_daily AS (FROM new_sleep), weigh_ins AS (FROM new_weight)
    SELECT * FROM @daily_health
)
