SELECT max(RELEASE) AS release FROM cat_variable
