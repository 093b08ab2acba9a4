, counts AS (SELECT subsection_id, count(*) AS n FROM subsection_variable GROUP BY subsection_id),
nested AS (
  SELECT t.section_id,
         list({'id': b.id, 'name': b.name, 'variable_count': coalesce(c.n, 0)} ORDER BY b.id) AS subsections
  FROM (SELECT DISTINCT section_id, subsection_id FROM tree) t
  JOIN sub_section b ON b.id = t.subsection_id
  LEFT JOIN counts c ON c.subsection_id = b.id
  GROUP BY t.section_id
)
SELECT s.id, s.name, CASE WHEN n.subsections IS NULL THEN [] ELSE n.subsections END AS subsections
FROM section s LEFT JOIN nested n ON n.section_id = s.id
