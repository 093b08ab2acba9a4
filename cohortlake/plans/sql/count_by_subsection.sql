SELECT CAST(subsection_id AS VARCHAR) AS subsection_agg, count(*) AS variable_count
FROM subsection_variable GROUP BY subsection_id
