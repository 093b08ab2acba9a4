SELECT * FROM section
