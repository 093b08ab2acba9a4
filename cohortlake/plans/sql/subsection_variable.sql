SELECT * FROM subsection_variable
