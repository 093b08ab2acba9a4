SELECT 'age_group' AS table_name, count(*) AS row_count FROM age_group
UNION ALL
SELECT 'gender_group' AS table_name, count(*) AS row_count FROM gender_group
UNION ALL
SELECT 'assessment' AS table_name, count(*) AS row_count FROM assessment
UNION ALL
SELECT 'section' AS table_name, count(*) AS row_count FROM section
UNION ALL
SELECT 'sub_section' AS table_name, count(*) AS row_count FROM sub_section
UNION ALL
SELECT 'tree' AS table_name, count(*) AS row_count FROM tree
UNION ALL
SELECT 'subsection_variable' AS table_name, count(*) AS row_count FROM subsection_variable
UNION ALL
SELECT 'variable_enum' AS table_name, count(*) AS row_count FROM variable_enum
UNION ALL
SELECT 'variant' AS table_name, count(*) AS row_count FROM variant
UNION ALL
SELECT 'variable' AS table_name, count(*) AS row_count FROM variable
UNION ALL
SELECT 'who' AS table_name, count(*) AS row_count FROM who
UNION ALL
SELECT 'who_when' AS table_name, count(*) AS row_count FROM who_when
