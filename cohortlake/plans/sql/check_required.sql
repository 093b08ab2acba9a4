-- with: checks
SELECT * FROM check_required
