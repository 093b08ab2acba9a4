SELECT * FROM gender_group
