, ids AS (SELECT DISTINCT id FROM variable WHERE id IS NOT NULL),
opts AS (
  SELECT variable, list({'code': code, 'label_nl': label_nl, 'label_en': label_en}
                       ORDER BY code NULLS FIRST, label_nl NULLS FIRST, label_en NULLS FIRST) AS options
  FROM variable_enum GROUP BY variable
)
SELECT ids.id, CASE WHEN opts.options IS NULL THEN [] ELSE opts.options END AS options
FROM ids LEFT JOIN opts ON opts.variable = ids.id
