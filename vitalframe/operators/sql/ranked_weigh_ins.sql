-- Every weigh-in with its local date and its place in that day, newest first.
SELECT *, timezone('Pacific/Auckland', measured_at)::DATE AS date,
       row_number() OVER (
           PARTITION BY user_id, timezone('Pacific/Auckland', measured_at)::DATE
           ORDER BY measured_at DESC, grpid DESC NULLS LAST, weight_kg DESC NULLS LAST
       )::INTEGER AS day_rank
FROM weigh_ins
