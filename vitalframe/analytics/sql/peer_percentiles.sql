WITH means AS (
    SELECT user_id, date_trunc('month', date)::DATE AS month, metric,
           sum(value)::DOUBLE / count(value) AS mean_value
    FROM @daily_values
    GROUP BY ALL
    HAVING count(value) >= 7
)
SELECT *, count(*) OVER (PARTITION BY month, metric) AS peers,
       100 * (rank() OVER (PARTITION BY month, metric ORDER BY mean_value) - 1) / peers
           AS percentile
FROM means
