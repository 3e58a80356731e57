-- The responses with a series, groups or dated measures that are no array of objects and nulls.
WITH arrays AS (
    SELECT response_id,
           unnest(CASE feed
               WHEN 'weight' THEN list_append(
                   [grp -> 'measures' FOR grp IN json_extract(doc, '$.body.measuregrps[*]')
                    IF (grp -> 'date')::VARCHAR
                       NOT IN ('null', '""', 'false', '[]', '{}', '0', '0.0', '-0.0')],
                   doc -> '$.body.measuregrps')
               ELSE [doc -> ('activities-' || feed)]
           END) AS items
    FROM @parsed_responses
    WHERE feed IN ('steps', 'heart', 'weight')
)
SELECT response_id FROM arrays
WHERE json_type(items) NOT IN ('ARRAY', 'NULL')
   OR NOT list_has_all(['OBJECT', 'NULL'], json_type(items, '$[*]'))
UNION
SELECT response_id FROM @parsed_responses
WHERE feed = 'weight' AND json_type(doc, '$.body') NOT IN ('OBJECT', 'NULL')
