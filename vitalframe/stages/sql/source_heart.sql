SELECT * FROM @fetch_and_land WHERE feed = 'heart'
