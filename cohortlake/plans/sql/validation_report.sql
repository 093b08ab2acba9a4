-- with: checks
SELECT * FROM conform_types
UNION ALL SELECT * FROM check_required
UNION ALL SELECT * FROM check_unique
UNION ALL SELECT * FROM check_references
UNION ALL SELECT 'variable', 'variants', 'mref', CAST(variable_id AS VARCHAR), CAST(variant_id AS VARCHAR) FROM variant_links WHERE NOT found
