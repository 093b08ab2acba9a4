, measured AS (SELECT DISTINCT id AS variable_id, CAST(unnest(string_split(variants, ',')) AS BIGINT) AS variant_id FROM variable WHERE variants IS NOT NULL),
reached AS (SELECT variable_id, count(DISTINCT ll_nr) AS n FROM measured JOIN (SELECT DISTINCT ll_nr, variant_id FROM who_when) USING (variant_id) GROUP BY variable_id)
SELECT i.id AS variable_id, coalesce(n, 0) AS participant_count
FROM (SELECT DISTINCT id FROM variable) i LEFT JOIN reached r ON r.variable_id = i.id
