, ids AS (SELECT DISTINCT id FROM variable WHERE id IS NOT NULL),
kids AS (
  SELECT subvariable_of AS parent, list_sort(list(DISTINCT id)) AS children
  FROM variable WHERE subvariable_of IS NOT NULL AND id IS NOT NULL GROUP BY subvariable_of
)
SELECT ids.id, CASE WHEN kids.children IS NULL THEN CAST([] AS BIGINT[]) ELSE kids.children END AS subvariables
FROM ids LEFT JOIN kids ON kids.parent = ids.id
