SELECT * FROM who_when
