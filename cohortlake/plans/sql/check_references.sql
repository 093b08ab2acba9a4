-- with: checks
SELECT * FROM check_references
