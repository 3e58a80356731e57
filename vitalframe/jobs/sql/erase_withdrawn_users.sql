WITH names AS (
    SELECT unnest([
        'api_responses', 'steps_daily', 'heart_daily', 'sleep_daily', 'weigh_ins',
        'incoming_steps', 'incoming_heart', 'incoming_sleep', 'incoming_weight', 'legacy_sleep'
    ]) AS table_name
), owners (table_name, user_id) AS (
    SELECT 'api_responses', user_id FROM api_responses
    UNION ALL SELECT 'steps_daily', user_id FROM steps_daily
    UNION ALL SELECT 'heart_daily', user_id FROM heart_daily
    UNION ALL SELECT 'sleep_daily', user_id FROM sleep_daily
    UNION ALL SELECT 'weigh_ins', user_id FROM weigh_ins
    UNION ALL SELECT 'incoming_steps', user_id FROM incoming_steps
    UNION ALL SELECT 'incoming_heart', user_id FROM incoming_heart
    UNION ALL SELECT 'incoming_sleep', user_id FROM incoming_sleep
    UNION ALL SELECT 'incoming_weight', user_id FROM incoming_weight
    UNION ALL SELECT 'legacy_sleep', user_id FROM legacy_sleep
)
SELECT table_name, count(o.user_id) AS rows_before, count(w.user_id) AS rows_erased,
       rows_before - rows_erased AS rows_after, count(DISTINCT w.user_id) AS users_erased
FROM names
LEFT JOIN owners o USING (table_name)
LEFT JOIN app_users w ON w.user_id = o.user_id AND w.withdrawn_on <= DATE '2024-10-07'
GROUP BY table_name
