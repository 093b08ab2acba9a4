SELECT participant_id, count(*) AS row_count, list_sort(list(ll_nr)) AS ll_nrs
FROM crosswalk GROUP BY participant_id HAVING count(*) > 1
