SELECT * FROM variable_enum
