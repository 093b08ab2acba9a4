-- with: checks
SELECT * FROM conform_types
