SELECT * FROM variant
