, refs AS (
  SELECT variable AS variable_id, 1 AS o, 0 AS w FROM variable_enum_rows
  UNION ALL
  SELECT VARIABLE_ID, 0, 1 FROM cat_whatwhen WHERE RELEASE = (SELECT r FROM rel)
)
SELECT variable_id, CAST(sum(o) AS BIGINT) AS option_count, CAST(sum(w) AS BIGINT) AS visit_link_count
FROM refs
WHERE variable_id IS NOT NULL AND variable_id NOT IN (SELECT VARIABLE_ID FROM v)
GROUP BY variable_id
