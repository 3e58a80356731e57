SELECT feed, date_text, date, count(*) AS items
FROM @series_items SEMI JOIN @readable_responses USING (response_id)
WHERE dated
GROUP BY ALL
