-- with: checks
SELECT * FROM variant_links
