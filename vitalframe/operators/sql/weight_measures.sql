-- The body weights of dated measure groups. What does not convert is null.
WITH measure_groups AS (
    SELECT response_id, user_id, feed, fetched_at,
           unnest(json_extract(doc, '$.body.measuregrps[*]')) AS grp
    FROM @parsed_responses
    WHERE feed = 'weight'
), measures AS (
    SELECT *, unnest(json_extract(grp, '$.measures[*]')) AS measure
    FROM measure_groups
    WHERE (grp -> 'date')::VARCHAR NOT IN ('null', '""', 'false', '[]', '{}', '0', '0.0', '-0.0')
), converted AS (
    -- Text must be a whole number, whereas numbers are truncated and booleans count as 1 or 0.
    SELECT *,
           CASE WHEN NOT regexp_matches((grp -> 'date')::VARCHAR, '^".*[.eE]')
                THEN trunc(try_cast(grp -> 'date' AS DOUBLE)) END AS seconds,
           try_cast(measure -> 'value' AS DOUBLE) AS mantissa,
           CASE WHEN NOT json_exists(measure, '$.unit') THEN 0
                WHEN NOT regexp_matches((measure -> 'unit')::VARCHAR, '^".*[.eE]')
                THEN try_cast(trunc(try_cast(measure -> 'unit' AS DOUBLE)) AS INTEGER)
           END AS exponent
    FROM measures
    WHERE (measure -> 'type')::VARCHAR IN ('1', '1.0') AND json_type(measure, '$.value') <> 'NULL'
)
SELECT response_id, user_id, feed, fetched_at, mantissa, exponent,
       try_cast(seconds AS BIGINT) AS epoch_seconds,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(seconds) END
           AS measured_at,
       CASE WHEN exponent <= 308 THEN mantissa * pow(10.0::DOUBLE, exponent) END AS weight_kg,
       try_cast(grp ->> 'grpid' AS BIGINT) AS grpid,
       try_cast(grp ->> 'attrib' AS INTEGER) AS attrib,
       try_cast(grp ->> 'category' AS INTEGER) AS category
FROM converted
