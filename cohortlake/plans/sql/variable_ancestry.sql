, ancestry AS (
  WITH RECURSIVE edges AS (
    SELECT DISTINCT id AS c, subvariable_of AS p FROM variable WHERE id IS NOT NULL AND subvariable_of IS NOT NULL
  ), r(variable_id, ancestor_id, depth) AS (
    SELECT c, p, 1 FROM edges
    UNION
    SELECT r.variable_id, e.p, r.depth + 1 FROM r JOIN edges e ON e.c = r.ancestor_id WHERE r.depth < 200
  )
  SELECT variable_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY variable_id, ancestor_id
)
SELECT * FROM ancestry
