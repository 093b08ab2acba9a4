, prev AS (SELECT max(RELEASE) AS p FROM cat_variable WHERE RELEASE < (SELECT r FROM rel)),
norm AS (
  SELECT RELEASE, LINE_NO, VARIABLE_ID,
    CASE WHEN VARIABLE_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE VARIABLE_NAME END AS name,
    CASE WHEN LABEL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LABEL END AS label,
    SUBVARIABLE_OF AS parent,
    CASE WHEN SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SECTION_NAME END AS sec,
    CASE WHEN SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBSECTION_NAME END AS sub,
    CASE WHEN ALT_SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SECTION_NAME END AS alt_sec,
    CASE WHEN ALT_SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SUBSECTION_NAME END AS alt_sub
  FROM cat_variable
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY RELEASE, VARIABLE_ID ORDER BY LINE_NO) AS k FROM norm
    WHERE RELEASE = (SELECT r FROM rel) OR RELEASE = (SELECT p FROM prev)) f
  WHERE k = 1
),
o AS (SELECT * FROM firsts WHERE RELEASE = (SELECT p FROM prev)),
n AS (SELECT * FROM firsts WHERE RELEASE = (SELECT r FROM rel)),
paired AS (
  SELECT coalesce(n.VARIABLE_ID, o.VARIABLE_ID) AS variable_id, o.VARIABLE_ID IS NOT NULL AS in_old,
         n.VARIABLE_ID IS NOT NULL AS in_new, o.name AS old_name, n.name AS new_name,
         list_filter([
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'variable_name' END,
           CASE WHEN o.label IS DISTINCT FROM n.label THEN 'label' END,
           CASE WHEN o.parent IS DISTINCT FROM n.parent THEN 'subvariable_of' END,
           CASE WHEN o.sec IS DISTINCT FROM n.sec THEN 'section_name' END,
           CASE WHEN o.sub IS DISTINCT FROM n.sub THEN 'subsection_name' END,
           CASE WHEN o.alt_sec IS DISTINCT FROM n.alt_sec THEN 'alt_section_name' END,
           CASE WHEN o.alt_sub IS DISTINCT FROM n.alt_sub THEN 'alt_subsection_name' END], lambda x: x IS NOT NULL) AS fields
  FROM o FULL OUTER JOIN n ON o.VARIABLE_ID = n.VARIABLE_ID
)
SELECT variable_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN fields ELSE CAST([] AS VARCHAR[]) END AS changed_fields,
       old_name, new_name
FROM paired
WHERE NOT in_old OR NOT in_new OR len(fields) > 0
