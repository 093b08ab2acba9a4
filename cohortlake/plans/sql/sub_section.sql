SELECT * FROM sub_section
