WITH responses AS (
    SELECT *, count(reason) OVER (PARTITION BY user_id, feed, fetched_at) > 0 AS rejected
    FROM @response_verdicts
), sizes (feed, rows_upserted, table_rows) AS (
    VALUES ('steps', (SELECT count(*) FROM @extract_steps), (SELECT count(*) FROM @ingest_steps)),
           ('heart', (SELECT count(*) FROM @extract_heart), (SELECT count(*) FROM @ingest_heart)),
           ('sleep', (SELECT count(*) FROM @extract_sleep), (SELECT count(*) FROM @ingest_sleep)),
           ('weight', (SELECT count(*) FROM @extract_weight), (SELECT count(*) FROM @ingest_weight))
)
SELECT feed,
       count(response_id) AS responses,
       count(DISTINCT (user_id, fetched_at)) FILTER (response_id IS NOT NULL) AS pulls,
       count(DISTINCT (user_id, fetched_at)) FILTER (rejected) AS rejected_pulls,
       rows_upserted,
       CASE WHEN feed = 'weight' THEN
           coalesce(sum(json_array_length(doc, '$.body.measuregrps')) FILTER (NOT rejected), 0)
       END::BIGINT AS groups_fetched,
       table_rows
FROM sizes LEFT JOIN responses USING (feed)
GROUP BY feed, rows_upserted, table_rows
