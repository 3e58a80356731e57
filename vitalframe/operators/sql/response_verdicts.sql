-- Each response once, with the reason why it is unsound, or null.
WITH bad_content AS (
    SELECT response_id FROM @misshapen_responses
    UNION
    SELECT response_id FROM @series_items WHERE dated AND value IS NOT NULL AND date IS NULL
    UNION
    SELECT response_id FROM @weight_measures WHERE measured_at IS NULL OR weight_kg IS NULL
)
SELECT *,
       CASE
           WHEN feed NOT IN ('steps', 'heart', 'sleep', 'weight') THEN 'feed'
           WHEN http_status IS NULL
             OR if(feed = 'weight', http_status BETWEEN 400 AND 599, http_status <> 200)
               THEN 'http_status'
           WHEN doc IS NULL THEN 'not_json'
           WHEN feed = 'weight' AND ((doc -> 'status')::VARCHAR IN ('0', '0.0', '-0.0')
                                     AND json_type(doc, '$.body') = 'OBJECT') IS NOT TRUE
               THEN 'envelope'
           WHEN response_id IN (FROM bad_content) OR (feed = 'sleep' AND start_date IS NULL)
               THEN 'content'
       END AS reason
FROM @parsed_responses
