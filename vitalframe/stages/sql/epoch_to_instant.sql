SELECT response_id, user_id, grpid, measured_at
FROM @weight_measures SEMI JOIN @readable_responses USING (response_id)
