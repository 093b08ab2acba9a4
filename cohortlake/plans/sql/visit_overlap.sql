, came AS (SELECT DISTINCT ll_nr, variant_id FROM who_when)
SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS participant_count
FROM came a JOIN came b ON a.ll_nr = b.ll_nr AND a.variant_id < b.variant_id GROUP BY ALL
