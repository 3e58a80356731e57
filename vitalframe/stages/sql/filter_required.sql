SELECT * EXCLUDE (value) FROM @lenient_int
