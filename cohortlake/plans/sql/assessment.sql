SELECT * FROM assessment
