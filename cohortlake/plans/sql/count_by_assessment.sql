SELECT v.assessment_id, count(*) AS link_count, count(DISTINCT w.ll_nr) AS participant_count
FROM who_when w LEFT JOIN variant v ON v.id = w.variant_id
GROUP BY v.assessment_id
