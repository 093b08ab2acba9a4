SELECT id, subsection_id, variable_id, CAST(subsection_id AS VARCHAR) AS subsection_agg FROM subsection_variable
