-- with: checks
SELECT * FROM check_unique
