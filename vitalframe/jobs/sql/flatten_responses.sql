WITH measures AS (
    SELECT response_id, user_id, feed, fetched_at,
           if(feed = 'steps', 'steps', 'resting_hr') AS metric, date, value::DOUBLE AS value
    FROM @series_items
    WHERE dated AND value IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM @sleep_summaries UNPIVOT (value FOR metric IN (
        minutes_asleep, minutes_in_bed, efficiency,
        minutes_deep, minutes_light, minutes_rem, minutes_wake
    ))
    UNION ALL BY NAME
    SELECT response_id, user_id, feed, fetched_at, 'weight_kg' AS metric, measured_at,
           weight_kg AS value
    FROM @weight_measures
)
SELECT response_id, user_id, fetched_at, metric, date, measured_at, value
FROM measures SEMI JOIN @accepted_pulls USING (user_id, feed, fetched_at)
