SELECT * FROM incoming_steps
