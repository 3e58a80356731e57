SELECT user_id, date, weight_kg FROM @ranked_weigh_ins WHERE day_rank = 1
