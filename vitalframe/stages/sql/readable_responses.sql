-- The responses whose items can be looked at: sound, or unsound only through an item.
SELECT response_id
FROM @response_verdicts ANTI JOIN @misshapen_responses USING (response_id)
WHERE reason IS NULL OR reason = 'content'
