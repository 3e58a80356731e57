WITH stored AS (
    SELECT 'steps' AS feed, * FROM steps_daily
    UNION ALL BY NAME SELECT 'heart' AS feed, * FROM heart_daily
    UNION ALL BY NAME SELECT 'sleep' AS feed, * FROM sleep_daily
    UNION ALL BY NAME SELECT 'weight' AS feed, * FROM weigh_ins
)
SELECT feed, user_id, coalesce(measured_at, timezone('UTC', date::TIMESTAMP)) AS key_at,
       count(*) AS copies,
       count(DISTINCT (steps, resting_hr, minutes_asleep, minutes_in_bed, efficiency, minutes_deep,
                       minutes_light, minutes_rem, minutes_wake,
                       weight_kg, grpid, attrib, category))
           AS variants,
       max(ingested_at) AS last_ingested_at
FROM stored
GROUP BY ALL
HAVING count(*) > 1
