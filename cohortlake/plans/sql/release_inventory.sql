, inventory AS (
  SELECT RELEASE AS release, 'cat_agegroup' AS table_name, count(*) AS row_count FROM cat_agegroup GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_gender' AS table_name, count(*) AS row_count FROM cat_gender GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_assessment' AS table_name, count(*) AS row_count FROM cat_assessment GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_variant' AS table_name, count(*) AS row_count FROM cat_variant GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_variable' AS table_name, count(*) AS row_count FROM cat_variable GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_enumeration' AS table_name, count(*) AS row_count FROM cat_enumeration GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_whatwhen' AS table_name, count(*) AS row_count FROM cat_whatwhen GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_who' AS table_name, count(*) AS row_count FROM cat_who GROUP BY RELEASE
  UNION ALL
  SELECT RELEASE AS release, 'cat_whowhen' AS table_name, count(*) AS row_count FROM cat_whowhen GROUP BY RELEASE
),
ranks AS (
  SELECT release, CAST(row_number() OVER (ORDER BY release DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT release FROM inventory) d
)
SELECT i.release, i.table_name, i.row_count, r.rank, r.rank <= 5 AS recent
FROM inventory i JOIN ranks r ON r.release = i.release
