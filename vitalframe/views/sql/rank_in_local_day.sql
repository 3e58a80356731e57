SELECT user_id, date AS local_date, day_rank, measured_at, weight_kg, grpid FROM @ranked_weigh_ins
