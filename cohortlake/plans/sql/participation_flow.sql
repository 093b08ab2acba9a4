, took AS (SELECT DISTINCT w.ll_nr, v.assessment_id AS r FROM who_when w JOIN variant v ON v.id = w.variant_id WHERE v.assessment_id IS NOT NULL),
rounds AS (SELECT r, lag(r) OVER (ORDER BY r) AS previous FROM (SELECT DISTINCT r FROM took)),
people AS (SELECT ll_nr, min(r) AS first, max(r) AS last FROM took GROUP BY ll_nr),
states AS (
  SELECT o.r, p.first, p.last, t.r IS NOT NULL AS came, b.r IS NOT NULL AS came_before
  FROM people p JOIN rounds o ON o.r >= p.first
  LEFT JOIN took t ON t.ll_nr = p.ll_nr AND t.r = o.r
  LEFT JOIN took b ON b.ll_nr = p.ll_nr AND b.r = o.previous
)
SELECT r AS assessment_id, count_if(r = first) AS joined, count_if(came AND r > first AND came_before) AS continued,
  count_if(came AND r > first AND NOT came_before) AS returned, count_if(NOT came AND r < last) AS paused,
  count_if(NOT came AND r > last) AS dropped_out
FROM states GROUP BY r
