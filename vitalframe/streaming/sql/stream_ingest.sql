SELECT 'steps' AS feed, user_id, date, NULL::TIMESTAMPTZ AS measured_at, steps::DOUBLE AS value,
       ingested_at
FROM @ingest_steps
UNION ALL
SELECT 'heart', user_id, date, NULL, resting_hr, ingested_at FROM @ingest_heart
UNION ALL
SELECT 'sleep', user_id, date, NULL, minutes_asleep, ingested_at FROM @ingest_sleep
UNION ALL
SELECT 'weight', user_id, NULL, measured_at, weight_kg, ingested_at FROM @ingest_weight
