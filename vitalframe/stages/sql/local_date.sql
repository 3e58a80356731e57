SELECT user_id, measured_at, date AS local_date, weight_kg FROM @ranked_weigh_ins
