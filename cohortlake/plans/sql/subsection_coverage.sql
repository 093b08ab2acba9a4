, flags AS (
  SELECT id, max(CASE WHEN variants IS NOT NULL THEN 1 ELSE 0 END) AS visits,
         max(CASE WHEN definition_en IS NOT NULL THEN 1 ELSE 0 END) AS definition
  FROM variable WHERE id IS NOT NULL GROUP BY id
),
members AS (
  SELECT b.subsection_id, count(*) AS variable_count,
         CAST(sum(coalesce(f.visits, 0)) AS BIGINT) AS with_visits,
         count(*) FILTER (WHERE b.variable_id IN (SELECT variable FROM variable_enum WHERE variable IS NOT NULL)) AS with_options,
         CAST(sum(coalesce(f.definition, 0)) AS BIGINT) AS with_definition
  FROM subsection_variable b LEFT JOIN flags f ON f.id = b.variable_id
  GROUP BY b.subsection_id
)
SELECT s.id AS subsection_id, s.name,
       coalesce(m.variable_count, 0) AS variable_count, coalesce(m.with_visits, 0) AS with_visits,
       coalesce(m.with_options, 0) AS with_options, coalesce(m.with_definition, 0) AS with_definition
FROM sub_section s LEFT JOIN members m ON m.subsection_id = s.id
