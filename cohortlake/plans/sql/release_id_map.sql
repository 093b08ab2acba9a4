, was AS (SELECT max(RELEASE) AS r FROM cat_variable WHERE RELEASE < (SELECT r FROM rel)),
raw_names AS (
  SELECT 'section' AS entity, unnest([SECTION_NAME, ALT_SECTION_NAME]) AS name FROM cat_variable WHERE RELEASE = (SELECT r FROM was)
  UNION SELECT 'sub_section', unnest([SUBSECTION_NAME, ALT_SUBSECTION_NAME]) FROM cat_variable WHERE RELEASE = (SELECT r FROM was)
),
old_names AS (
  SELECT entity, name, row_number() OVER (PARTITION BY entity ORDER BY name) - 1 AS id FROM raw_names
  WHERE name IS NOT NULL AND name NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
new_names AS (SELECT 'section' AS entity, name, id FROM section UNION ALL SELECT 'sub_section', name, id FROM sub_section),
old_who AS (SELECT row_number() OVER (ORDER BY LINE_NO) - 1 AS id, PARTICIPANT_ID AS code FROM cat_who WHERE RELEASE = (SELECT r FROM was)),
new_who AS (SELECT participant_id AS code, min(ll_nr) AS id FROM crosswalk GROUP BY ALL)
SELECT o.entity, o.id AS old_id, n.id AS new_id FROM old_names o LEFT JOIN new_names n USING (entity, name)
UNION ALL SELECT 'who', o.id, n.id FROM old_who o LEFT JOIN new_who n USING (code)
