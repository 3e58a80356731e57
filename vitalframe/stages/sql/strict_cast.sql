SELECT response_id, user_id, grpid, epoch_seconds, mantissa, exponent
FROM @weight_measures SEMI JOIN @readable_responses USING (response_id)
