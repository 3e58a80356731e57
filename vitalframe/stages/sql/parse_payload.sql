SELECT response_id, user_id, feed, doc IS NOT NULL AS is_object,
       doc IS NOT NULL AND response_id NOT IN @misshapen_responses AS fits_schema
FROM @parsed_responses
WHERE feed IN ('steps', 'heart', 'sleep', 'weight')
