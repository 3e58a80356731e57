SELECT response_id, user_id, feed, date_text, value
FROM @series_items SEMI JOIN @readable_responses USING (response_id)
WHERE dated AND has_value
