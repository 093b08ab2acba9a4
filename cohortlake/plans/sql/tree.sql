SELECT * FROM tree
