SELECT user_id, DATE '2024-09-07' AS start_date, DATE '2024-10-07' AS end_date
FROM app_users
WHERE enrolled_on <= DATE '2024-10-07'
  AND (withdrawn_on IS NULL OR withdrawn_on > DATE '2024-10-07')
