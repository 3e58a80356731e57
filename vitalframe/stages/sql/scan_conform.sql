SELECT * FROM sleep_daily
