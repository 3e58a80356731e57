WITH new_days AS (
    SELECT user_id, date, list(steps ORDER BY steps) AS new_values
    FROM incoming_steps
    GROUP BY user_id, date, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, date)
), old_days AS (
    SELECT user_id, date, list(steps ORDER BY steps) AS old_values FROM steps_daily GROUP BY ALL
)
SELECT user_id, date,
       CASE WHEN old_values IS NULL THEN 'insert'
            WHEN old_values IS NOT DISTINCT FROM new_values THEN 'unchanged'
            ELSE 'update' END AS change,
       coalesce(len(old_values), 0) AS old_rows, len(new_values) AS new_rows,
       list_max(old_values) AS old_steps, list_max(new_values) AS new_steps
FROM new_days LEFT JOIN old_days USING (user_id, date)
