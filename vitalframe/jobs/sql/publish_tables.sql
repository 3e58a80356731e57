-- Each key shows its latest batch among those applied by the moment, or else its stored rows.
WITH stored(feed, user_id, key, value, stamp) AS (
    SELECT 'steps', user_id, date::VARCHAR, steps::DOUBLE, ingested_at FROM steps_daily
    UNION ALL SELECT 'heart', user_id, date::VARCHAR, resting_hr, ingested_at FROM heart_daily
    UNION ALL SELECT 'sleep', user_id, date::VARCHAR, minutes_asleep, ingested_at FROM sleep_daily
    UNION ALL SELECT 'weight', user_id, measured_at::VARCHAR, weight_kg, ingested_at FROM weigh_ins
), waiting(feed, user_id, key, value, stamp) AS (
    SELECT 'steps', user_id, date::VARCHAR, steps::DOUBLE, fetched_at FROM incoming_steps
    UNION ALL SELECT 'heart', user_id, date::VARCHAR, resting_hr, fetched_at FROM incoming_heart
    UNION ALL SELECT 'sleep', user_id, date::VARCHAR, minutes_asleep, fetched_at FROM incoming_sleep
    UNION ALL
    SELECT 'weight', user_id, measured_at::VARCHAR, weight_kg, fetched_at FROM incoming_weight
), shown AS (
    SELECT *
    FROM (
        SELECT *, false AS is_batch, unnest(['stopped', 'final']) AS moment FROM stored
        UNION ALL SELECT *, true, unnest(['stopped', 'final']) FROM waiting
    )
    WHERE moment = 'final' OR NOT is_batch OR stamp < TIMESTAMPTZ '2024-10-07 00:00:00+00'
    QUALIFY rank() OVER (
        PARTITION BY moment, feed, user_id, key
        ORDER BY is_batch DESC, if(is_batch, stamp, NULL) DESC
    ) = 1
)
SELECT moment, feed, user_id, count(*) AS row_count, count(DISTINCT key) AS key_count,
       sum(value) FILTER (isfinite(value)) AS value_sum, max(stamp) AS last_ingested_at
FROM shown
GROUP BY ALL
