WITH RECURSIVE nights AS MATERIALIZED (
    SELECT user_id, date, max(minutes_asleep) AS minutes_asleep,
           row_number() OVER (PARTITION BY user_id ORDER BY date) AS place
    FROM sleep_daily
    WHERE minutes_asleep > 0
    GROUP BY user_id, date
), debts AS (
    SELECT *, greatest(420 - minutes_asleep, 0)::BIGINT AS debt_minutes,
           (minutes_asleep < 420)::INTEGER AS nights_in_debt
    FROM nights
    WHERE place = 1
    UNION ALL
    SELECT n.*, greatest(d.debt_minutes + 420 - n.minutes_asleep, 0),
           if(d.debt_minutes + 420 > n.minutes_asleep, d.nights_in_debt + 1, 0)
    FROM debts d JOIN nights n ON n.user_id = d.user_id AND n.place = d.place + 1
)
SELECT * EXCLUDE (place) FROM debts
