SELECT * FROM three_way
