SELECT * FROM steps_daily ANTI JOIN incoming_steps USING (user_id, date)
