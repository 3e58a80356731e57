-- The items of steps and heart responses, with their date and value where those convert.
WITH items AS (
    SELECT response_id, user_id, feed, fetched_at,
           unnest(json_extract(doc -> ('activities-' || feed), '$[*]')) AS item
    FROM @parsed_responses
    WHERE feed IN ('steps', 'heart')
), members AS (
    SELECT * EXCLUDE (item), item -> 'dateTime' AS raw_date,
           if(feed = 'steps', item -> '$.value', item -> '$.value.restingHeartRate') AS raw
    FROM items
), converted AS (
    SELECT *, raw_date ->> '$' AS date_text,
           CASE json_type(raw)
               WHEN 'BOOLEAN' THEN raw::BOOLEAN::BIGINT
               WHEN 'DOUBLE' THEN try_cast(trunc(raw::DOUBLE) AS BIGINT)
               ELSE try_cast(regexp_extract(raw ->> '$', '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
           END AS number
    FROM members
)
SELECT response_id, user_id, feed, fetched_at, date_text,
       coalesce(date_text <> '' AND raw_date::VARCHAR NOT IN ('0', '0.0', '-0.0'), false) AS dated,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS date,
       coalesce(json_type(raw) <> 'NULL', false) AS has_value,
       if(feed = 'steps', number, try_cast(number AS INTEGER)) AS value
FROM converted
