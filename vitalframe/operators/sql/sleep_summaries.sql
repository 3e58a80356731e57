-- The night of each sleep response that has a total, readable or not.
WITH members AS (
    SELECT response_id, user_id, feed, fetched_at, start_date AS date,
           json_extract(doc -> 'summary', [
               '$.totalMinutesAsleep', '$.totalTimeInBed', '$.efficiency',
               '$.stages.deep', '$.stages.light', '$.stages.rem', '$.stages.wake'
           ]) AS raws
    FROM @parsed_responses
    WHERE feed = 'sleep'
), converted AS (
    SELECT *, list_transform(raws, lambda raw: CASE json_type(raw)
               WHEN 'BOOLEAN' THEN raw::BOOLEAN::INTEGER
               WHEN 'DOUBLE' THEN try_cast(trunc(raw::DOUBLE) AS INTEGER)
               ELSE try_cast(regexp_extract(raw ->> '$', '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
           END) AS n
    FROM members
    WHERE len(list_filter(raws[1:3], lambda raw: json_type(raw) <> 'NULL')) > 0
)
SELECT response_id, user_id, feed, fetched_at, date,
       n[1] AS minutes_asleep, n[2] AS minutes_in_bed, n[3] AS efficiency, n[4] AS minutes_deep,
       n[5] AS minutes_light, n[6] AS minutes_rem, n[7] AS minutes_wake
FROM converted
