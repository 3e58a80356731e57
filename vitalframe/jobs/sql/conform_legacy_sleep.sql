WITH converted AS (
    SELECT user_id,
           list_transform([
               minutes_asleep::VARCHAR, minutes_in_bed::VARCHAR, efficiency::VARCHAR,
               minutes_deep, minutes_light, minutes_rem, minutes_wake
           ], lambda text: trim(text, ' ')) AS texts,
           list_transform(texts, lambda text:
               try_cast(regexp_extract(text, '^[+-]?\d+$') AS INTEGER)) AS n,
           date AS raw_date, ingested_at AS raw_stamp,
           try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           try_cast(regexp_extract(
               trim(ingested_at, ' '),
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)$'
           ) AS TIMESTAMPTZ) AS stamp
    FROM legacy_sleep
)
SELECT user_id, day AS date, n[1] AS minutes_asleep, n[2] AS minutes_in_bed, n[3] AS efficiency,
       n[4] AS minutes_deep, n[5] AS minutes_light, n[6] AS minutes_rem, n[7] AS minutes_wake,
       stamp AS ingested_at
FROM converted
QUALIFY bool_and(
    list_count(texts) = list_count(n)
    AND (raw_date IS NULL) = (day IS NULL) AND (raw_stamp IS NULL) = (stamp IS NULL)
) OVER (PARTITION BY user_id)
