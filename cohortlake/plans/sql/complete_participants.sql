, parts AS (
  SELECT DISTINCT p.subvariable_of AS variable_id, p.id AS part FROM variable p WHERE p.subvariable_of IN (SELECT id FROM variable)
),
measured AS (SELECT DISTINCT id AS part, CAST(unnest(string_split(variants, ',')) AS BIGINT) AS variant_id FROM variable WHERE variants IS NOT NULL),
sizes AS (SELECT variable_id, count(*) AS part_count FROM parts GROUP BY variable_id),
held AS (
  SELECT p.variable_id, w.ll_nr, count(DISTINCT p.part) AS n
  FROM parts p JOIN measured m USING (part) JOIN (SELECT DISTINCT ll_nr, variant_id FROM who_when) w USING (variant_id) GROUP BY ALL
)
SELECT s.variable_id, s.part_count, coalesce(count_if(h.n = s.part_count), 0) AS complete_count, coalesce(count_if(h.n < s.part_count), 0) AS partial_count
FROM sizes s LEFT JOIN held h USING (variable_id) GROUP BY ALL
