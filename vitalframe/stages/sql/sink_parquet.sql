SELECT * FROM @union_all
