WITH RECURSIVE nodes AS (
    SELECT response_id, feed, fetched_at, NULL::VARCHAR AS path, doc AS node
    FROM @parsed_responses
    WHERE http_status = 200 AND doc IS NOT NULL
    UNION ALL
    SELECT response_id, feed, fetched_at,
           if(json_type(node) = 'ARRAY', path || '[]',
              concat_ws('.', path, unnest(json_keys(node)))),
           unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'),
                     json_extract(node, '$.*')))
    FROM nodes
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT feed, path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
