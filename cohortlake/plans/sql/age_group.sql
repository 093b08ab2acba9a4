SELECT * FROM age_group
