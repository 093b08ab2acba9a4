SELECT variant_id, count(*) AS link_count, count(DISTINCT ll_nr) AS participant_count
FROM who_when GROUP BY variant_id
