, ww AS (SELECT VARIABLE_ID, VARIANT_ID FROM cat_whatwhen WHERE RELEASE = (SELECT r FROM rel))
SELECT v.assessment_id, count(*) AS link_count, count(DISTINCT w.VARIABLE_ID) AS variable_count,
       count(DISTINCT w.VARIANT_ID) AS variant_count
FROM ww w LEFT JOIN variant v ON v.id = w.VARIANT_ID
GROUP BY v.assessment_id
