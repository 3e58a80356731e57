WITH sound AS (
    FROM @response_verdicts WHERE reason IS NULL
), outcomes AS (
    SELECT response_id,
           CASE WHEN NOT dated THEN 'undated' WHEN NOT has_value THEN 'no_value'
                WHEN value IS NULL THEN 'unreadable' ELSE 'kept' END AS outcome
    FROM @series_items
    UNION ALL
    SELECT response_id,
           CASE WHEN night.feed IS NULL THEN 'no_value'
                WHEN coalesce(minutes_asleep, minutes_in_bed, efficiency) IS NULL THEN 'unreadable'
                ELSE 'kept' END
    FROM sound LEFT JOIN @sleep_summaries night USING (response_id)
    WHERE sound.feed = 'sleep'
    UNION ALL
    SELECT response_id,
           CASE WHEN coalesce((grp -> 'date')::VARCHAR, 'null')
                     IN ('null', '""', '0', '0.0', '-0.0') THEN 'undated'
                WHEN len(list_filter(json_extract(grp, '$.measures[*]'), lambda m:
                    (m -> 'type')::VARCHAR IN ('1', '1.0') AND json_type(m, '$.value') <> 'NULL'
                )) > 0 THEN 'kept'
                ELSE 'no_value' END
    FROM (
        SELECT response_id, unnest(json_extract(doc, '$.body.measuregrps[*]')) AS grp
        FROM sound
        WHERE feed = 'weight'
    )
)
SELECT feed, timezone('UTC', fetched_at)::DATE AS day, outcome,
       count(*) AS items, count(DISTINCT user_id) AS users
FROM outcomes JOIN sound USING (response_id)
GROUP BY ALL
