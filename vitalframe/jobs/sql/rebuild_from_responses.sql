WITH fetched AS (
    SELECT user_id, 'steps' AS feed, date::TIMESTAMP AS key_at, steps::DOUBLE AS value, fetched_at
    FROM @extract_steps
    UNION ALL
    SELECT user_id, 'heart', date::TIMESTAMP, resting_hr, fetched_at FROM @extract_heart
    UNION ALL
    SELECT user_id, 'sleep', date::TIMESTAMP, minutes_asleep, fetched_at FROM @extract_sleep
    UNION ALL
    SELECT user_id, 'weight', timezone('UTC', measured_at), weight_kg, fetched_at
    FROM @extract_weight
), kept AS (
    SELECT * FROM fetched
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, feed, key_at)
)
SELECT user_id, feed, count(*) AS row_count, count(DISTINCT key_at) AS key_count,
       min(key_at)::DATE AS first_date, max(key_at)::DATE AS last_date,
       sum(value) AS value_sum, max(fetched_at) AS last_ingested_at
FROM kept
GROUP BY ALL
