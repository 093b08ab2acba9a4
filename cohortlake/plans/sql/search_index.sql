, texts AS (
  SELECT s.id, b.name AS text FROM subsection_variable s JOIN sub_section b ON b.id = s.subsection_id
  UNION ALL SELECT s.id, unnest([v.name, v.label, v.definition_en, v.definition_nl]) FROM subsection_variable s JOIN variable v ON v.id = s.variable_id
  UNION ALL SELECT s.id, t.name FROM subsection_variable s
    JOIN (SELECT DISTINCT id, CAST(unnest(string_split(variants, ',')) AS BIGINT) AS variant_id FROM variable WHERE variants IS NOT NULL) m ON m.id = s.variable_id
    JOIN variant t ON t.id = m.variant_id
  UNION ALL SELECT s.id, unnest([e.label_nl, e.label_en]) FROM subsection_variable s JOIN variable_enum e ON e.variable = s.variable_id
)
SELECT term, id, count(*) AS occurrences
FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS term FROM texts WHERE text IS NOT NULL) GROUP BY ALL
