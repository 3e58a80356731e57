WITH current_instants AS (
    SELECT user_id, grpid, measured_at, fetched_at
    FROM incoming_weight
    WHERE grpid IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY user_id, grpid)
), moves AS (
    SELECT user_id, grpid, max(measured_at) AS moved_to, fetched_at AS checked_at
    FROM current_instants
    GROUP BY ALL
)
SELECT user_id, grpid, measured_at, weight_kg, moved_to, checked_at
FROM @upsert_by_instant
JOIN moves USING (user_id, grpid)
ANTI JOIN current_instants USING (user_id, grpid, measured_at)
