SELECT w.gender_group, w.age_group_at_1a, count(*) AS participant_count, count(l.ll_nr) AS linked_count
FROM who w LEFT JOIN (SELECT DISTINCT ll_nr FROM who_when) l ON l.ll_nr = w.ll_nr
GROUP BY w.gender_group, w.age_group_at_1a
