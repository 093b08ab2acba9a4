, first_name AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY _line) AS k FROM variable_rows WHERE id IS NOT NULL) f
  WHERE k = 1
),
first_variant AS (
  SELECT id, name, assessment_id FROM (
    SELECT id, name, assessment_id, row_number() OVER (PARTITION BY id ORDER BY _line) AS k FROM variant_rows WHERE id IS NOT NULL) f
  WHERE k = 1
),
elements AS (
  SELECT DISTINCT vid, variants, pos, el FROM (
    SELECT id AS vid, variants, generate_subscripts(string_split(variants, ','), 1) AS pos,
           CAST(unnest(string_split(variants, ',')) AS BIGINT) AS el
    FROM variable_rows WHERE variants IS NOT NULL AND variants <> '') u
),
lists AS (
  SELECT e.vid, e.variants, list({'id': e.el, 'name': f.name, 'assessment_id': f.assessment_id} ORDER BY e.pos) AS items
  FROM elements e LEFT JOIN first_variant f ON f.id = e.el
  GROUP BY e.vid, e.variants
),
vars AS (
  SELECT vr.id,
         {'id': vr.id, 'name': vr.name, 'label': vr.label, 'subvariable_of': vr.subvariable_of, 'parent_name': p.name,
          'variants': CASE WHEN l.items IS NULL THEN [] ELSE l.items END} AS variable
  FROM variable_rows vr
  LEFT JOIN first_name p ON p.id = vr.subvariable_of
  LEFT JOIN lists l ON l.vid = vr.id AND l.variants IS NOT DISTINCT FROM vr.variants
)
SELECT b.id, {'id': s.id, 'name': s.name, 'wiki': s.wiki} AS subsection, v.variable
FROM subsection_variable b
LEFT JOIN sub_section s ON s.id = b.subsection_id
LEFT JOIN vars v ON v.id = b.variable_id
