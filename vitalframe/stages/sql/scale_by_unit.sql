SELECT response_id, user_id, grpid, weight_kg
FROM @weight_measures SEMI JOIN @readable_responses USING (response_id)
