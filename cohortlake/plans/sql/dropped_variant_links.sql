, ww AS (SELECT VARIABLE_ID, VARIANT_ID FROM cat_whatwhen WHERE RELEASE = (SELECT r FROM rel))
SELECT 'null_variant' AS reason, count(*) AS link_count FROM ww WHERE VARIANT_ID IS NULL
UNION ALL
SELECT 'unknown_variable', count(*) FROM ww
WHERE VARIANT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM v WHERE v.VARIABLE_ID = ww.VARIABLE_ID)
