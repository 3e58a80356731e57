WITH observed AS (
    SELECT user_id, date, ingested_at AS seen_at, max(steps) AS steps
    FROM (FROM steps_daily UNION ALL FROM incoming_steps)
    WHERE steps IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY user_id, date) AS places
    FROM observed
    WINDOW in_order AS (PARTITION BY user_id, date ORDER BY seen_at)
    QUALIFY steps IS DISTINCT FROM lag(steps) OVER in_order
)
SELECT user_id, date, (row_number() OVER versions)::INTEGER AS version, steps,
       seen_at AS valid_from, lead(seen_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, places + 1) - place AS observations
FROM starts
WINDOW versions AS (PARTITION BY user_id, date ORDER BY seen_at)
