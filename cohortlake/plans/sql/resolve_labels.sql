, first_name AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY _line) AS k FROM variable_rows WHERE id IS NOT NULL) f
  WHERE k = 1
)
SELECT b.id, b.subsection_id, b.variable_id, f.name AS variable_label
FROM subsection_variable b LEFT JOIN first_name f ON f.id = b.variable_id
