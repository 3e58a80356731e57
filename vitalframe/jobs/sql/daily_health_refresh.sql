-- The view computed afresh: the updated tables take the stored tables' names.
WITH new_steps AS @union_all, new_heart AS @resume_upserts,
     new_sleep AS @upsert_by_date, new_weight AS @upsert_by_instant
SELECT * FROM (
    WITH steps_daily AS (FROM new_steps), heart_daily AS (FROM new_heart),
         sleep_daily AS (FROM new_sleep), weigh_ins AS (FROM new_weight)
    SELECT * FROM @daily_health
)
