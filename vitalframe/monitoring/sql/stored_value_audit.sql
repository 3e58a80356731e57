WITH weights AS @ranked_weigh_ins, breaches AS (
    SELECT user_id, date, 'steps_range' AS rule FROM steps_daily WHERE (steps >= 0) IS NOT TRUE
    UNION ALL
    SELECT user_id, date, 'heart_range' FROM heart_daily
    WHERE (resting_hr BETWEEN 25 AND 220) IS NOT TRUE
    UNION ALL
    SELECT user_id, date, 'sleep_range'
    FROM (SELECT *, list_value(*COLUMNS('^minutes_')) AS minutes FROM sleep_daily)
    WHERE list_min(minutes) < 0 OR list_max(minutes) > 1440 OR efficiency NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT user_id, date, 'asleep_over_in_bed' FROM sleep_daily
    WHERE minutes_asleep > minutes_in_bed
    UNION ALL
    SELECT user_id, date, 'stage_sum' FROM sleep_daily
    WHERE minutes_deep::BIGINT + minutes_light + minutes_rem <> minutes_asleep
    UNION ALL
    SELECT user_id, date, 'weight_range' FROM weights
    WHERE (weight_kg BETWEEN 2 AND 500) IS NOT TRUE
    UNION ALL
    SELECT user_id, date, 'clock_reset' FROM weights
    WHERE measured_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
)
SELECT user_id, rule, count(*) AS bad_rows, min(date) AS first_date, max(date) AS last_date
FROM breaches
GROUP BY ALL
