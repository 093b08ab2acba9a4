SELECT * FROM who
