WITH readings AS (
    SELECT 'steps' AS feed, user_id, date, fetched_at, max(steps) AS value
    FROM incoming_steps GROUP BY ALL
    UNION ALL
    SELECT 'heart', user_id, date, fetched_at, max(resting_hr) FROM incoming_heart GROUP BY ALL
    UNION ALL
    SELECT 'sleep', user_id, date, fetched_at, max(minutes_asleep) FROM incoming_sleep GROUP BY ALL
), refetched AS (
    SELECT feed, (timezone('Pacific/Auckland', fetched_at)::DATE - date)::INTEGER AS age_days,
           value IS DISTINCT FROM lag(value) OVER in_order AS revised
    FROM readings
    WINDOW in_order AS (PARTITION BY feed, user_id, date ORDER BY fetched_at)
    QUALIFY row_number() OVER in_order > 1
), ages AS (
    SELECT feed, age_days, count(*) AS refetches, count(*) FILTER (revised) AS revisions
    FROM refetched
    GROUP BY ALL
)
SELECT *, sum(revisions) OVER (PARTITION BY feed ORDER BY age_days)
          / nullif(sum(revisions) OVER (PARTITION BY feed), 0) AS caught_share
FROM ages
