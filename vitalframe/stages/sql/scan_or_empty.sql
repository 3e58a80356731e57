SELECT * FROM heart_daily
