-- DuckDB also lists legacy three-letter ids such as PST, which are no IANA names.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) <> 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'
    ))
), days AS (
    SELECT user_id, weight_kg, coalesce(name, 'Pacific/Auckland') AS zone,
           timezone(zone, measured_at)::DATE AS date
    FROM weigh_ins LEFT JOIN app_users USING (user_id) LEFT JOIN zones ON name = time_zone
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date
        ORDER BY measured_at DESC, grpid DESC NULLS LAST, weight_kg DESC NULLS LAST
    ) = 1
)
SELECT user_id, date, weight_kg, steps, resting_hr,
       minutes_asleep, minutes_deep, minutes_rem, minutes_light, efficiency, zone
FROM days
LEFT JOIN steps_daily USING (user_id, date)
LEFT JOIN heart_daily USING (user_id, date)
LEFT JOIN sleep_daily USING (user_id, date)
