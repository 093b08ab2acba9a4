-- The twelve catalogue tables of the latest release, as common table expressions.
-- The IN-list is the set of raw null tokens; row_number() - 1 gives gap-free ids.
WITH
rel AS (SELECT max(RELEASE) AS r FROM cat_variable),
v AS (
  SELECT LINE_NO, VARIABLE_ID, SUBVARIABLE_OF,
    CASE WHEN VARIABLE_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE VARIABLE_NAME END AS VARIABLE_NAME,
    CASE WHEN LABEL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LABEL END AS LABEL,
    CASE WHEN DEFINITION_EN IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DEFINITION_EN END AS DEFINITION_EN,
    CASE WHEN DEFINITION_NL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DEFINITION_NL END AS DEFINITION_NL,
    CASE WHEN SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SECTION_NAME END AS SECTION_NAME,
    CASE WHEN SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBSECTION_NAME END AS SUBSECTION_NAME,
    CASE WHEN ALT_SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SECTION_NAME END AS ALT_SECTION_NAME,
    CASE WHEN ALT_SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SUBSECTION_NAME END AS ALT_SUBSECTION_NAME,
    CASE WHEN WIKI_HYPERLINK IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE WIKI_HYPERLINK END AS WIKI_HYPERLINK
  FROM cat_variable WHERE RELEASE = (SELECT r FROM rel)
),
age_group AS (
  SELECT AGEGROUP_ID AS id, CASE WHEN LABEL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LABEL END AS name
  FROM cat_agegroup WHERE RELEASE = (SELECT r FROM rel)
),
gender_group AS (
  SELECT GENDER_ID AS id, lower(CASE WHEN LABEL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LABEL END) AS name
  FROM cat_gender WHERE RELEASE = (SELECT r FROM rel)
),
assessment AS (
  SELECT ASSESSMENT_ID AS id, CASE WHEN NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE NAME END AS name
  FROM cat_assessment WHERE RELEASE = (SELECT r FROM rel)
),
variant_rows AS (
  SELECT VARIANT_ID AS id, CASE WHEN NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE NAME END AS name,
         ASSESSMENT_ID AS assessment_id, LINE_NO AS _line
  FROM cat_variant WHERE RELEASE = (SELECT r FROM rel)
),
variant AS (SELECT id, name, assessment_id FROM variant_rows),
variable_enum_rows AS (
  SELECT VARIABLE_ID AS variable, ENUMERATION_CODE AS code, ENUMERATION_NL AS label_nl,
         ENUMERATION_EN AS label_en, LINE_NO AS _line
  FROM cat_enumeration WHERE RELEASE = (SELECT r FROM rel)
),
variable_enum AS (SELECT variable, code, label_nl, label_en FROM variable_enum_rows),
section AS (
  SELECT row_number() OVER (ORDER BY name) - 1 AS id, name FROM (
    SELECT SECTION_NAME AS name FROM v WHERE SECTION_NAME IS NOT NULL
    UNION SELECT ALT_SECTION_NAME FROM v WHERE ALT_SECTION_NAME IS NOT NULL) s
),
sub_placed AS (
  SELECT SUBSECTION_NAME AS name, 0 AS role, LINE_NO, WIKI_HYPERLINK AS wiki FROM v WHERE SUBSECTION_NAME IS NOT NULL
  UNION ALL
  SELECT ALT_SUBSECTION_NAME, 1, LINE_NO, WIKI_HYPERLINK FROM v WHERE ALT_SUBSECTION_NAME IS NOT NULL
),
sub_section AS (
  SELECT row_number() OVER (ORDER BY name) - 1 AS id, name, wiki FROM (
    SELECT name, wiki, row_number() OVER (PARTITION BY name ORDER BY role, LINE_NO) AS k FROM sub_placed) f
  WHERE k = 1
),
tree AS (
  SELECT row_number() OVER (ORDER BY s.id, b.id) - 1 AS id, s.id AS section_id, b.id AS subsection_id
  FROM (SELECT SECTION_NAME AS sn, SUBSECTION_NAME AS bn FROM v
        WHERE SECTION_NAME IS NOT NULL AND SUBSECTION_NAME IS NOT NULL
        UNION
        SELECT ALT_SECTION_NAME, ALT_SUBSECTION_NAME FROM v
        WHERE ALT_SECTION_NAME IS NOT NULL AND ALT_SUBSECTION_NAME IS NOT NULL) p
  JOIN section s ON s.name = p.sn
  JOIN sub_section b ON b.name = p.bn
),
subsection_variable AS (
  SELECT row_number() OVER (ORDER BY b.id, m.variable_id) - 1 AS id, b.id AS subsection_id, m.variable_id
  FROM (SELECT SUBSECTION_NAME AS bn, VARIABLE_ID AS variable_id FROM v WHERE SUBSECTION_NAME IS NOT NULL
        UNION
        SELECT ALT_SUBSECTION_NAME, VARIABLE_ID FROM v WHERE ALT_SUBSECTION_NAME IS NOT NULL) m
  JOIN sub_section b ON b.name = m.bn
),
variants_list AS (
  SELECT VARIABLE_ID, string_agg(CAST(VARIANT_ID AS VARCHAR), ',' ORDER BY CAST(VARIANT_ID AS VARCHAR)) AS variants
  FROM (SELECT DISTINCT VARIABLE_ID, VARIANT_ID FROM cat_whatwhen
        WHERE RELEASE = (SELECT r FROM rel) AND VARIANT_ID IS NOT NULL) d
  GROUP BY VARIABLE_ID
),
variable_rows AS (
  SELECT v.VARIABLE_ID AS id, v.VARIABLE_NAME AS name, v.LABEL AS label, l.variants,
         v.DEFINITION_EN AS definition_en, v.DEFINITION_NL AS definition_nl, v.SUBVARIABLE_OF AS subvariable_of,
         concat_ws(',', CAST(b1.id AS VARCHAR), CAST(b2.id AS VARCHAR)) AS subsections, v.LINE_NO AS _line
  FROM v
  LEFT JOIN sub_section b1 ON b1.name = v.SUBSECTION_NAME
  LEFT JOIN sub_section b2 ON b2.name = v.ALT_SUBSECTION_NAME
  LEFT JOIN variants_list l ON l.VARIABLE_ID = v.VARIABLE_ID
),
variable AS (
  SELECT id, name, label, variants, definition_en, definition_nl, subvariable_of, subsections FROM variable_rows
),
participants AS (
  SELECT row_number() OVER (ORDER BY LINE_NO) - 1 AS ll_nr,
    CASE WHEN PARTICIPANT_ID IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE PARTICIPANT_ID END AS PARTICIPANT_ID,
    CASE WHEN GENDER IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE GENDER END AS gender_group,
    AGE_GROUP_AT1A AS age_group_at_1a, AGE_GROUP_AT2A AS age_group_at_2a, AGE_GROUP_AT3A AS age_group_at_3a,
    CASE WHEN DATE_OF_BIRTH IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DATE_OF_BIRTH END AS year_of_birth,
    CASE WHEN SUBCOHORTGWAS IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBCOHORTGWAS END AS subcohortgwas_group,
    CASE WHEN SUBCOHORTUGLI IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBCOHORTUGLI END AS subcohortugli_group,
    CASE WHEN SUBCOHORTDEEP IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBCOHORTDEEP END AS subcohortdeep_group,
    CASE WHEN SUBCOHORTDAG3 IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBCOHORTDAG3 END AS subcohortdag3_group
  FROM cat_who WHERE RELEASE = (SELECT r FROM rel)
),
who AS (
  SELECT ll_nr, gender_group, age_group_at_1a, age_group_at_2a, age_group_at_3a, year_of_birth,
         subcohortgwas_group, subcohortugli_group, subcohortdeep_group, subcohortdag3_group
  FROM participants
),
crosswalk AS (
  SELECT PARTICIPANT_ID AS participant_id, ll_nr FROM participants WHERE PARTICIPANT_ID IS NOT NULL
),
links AS (
  SELECT LINE_NO, CASE WHEN PARTICIPANT_ID IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE PARTICIPANT_ID END AS PARTICIPANT_ID, VARIANT_ID
  FROM cat_whowhen WHERE RELEASE = (SELECT r FROM rel)
),
who_when AS (
  SELECT row_number() OVER (ORDER BY c.ll_nr, w.LINE_NO) - 1 AS id, c.ll_nr, w.VARIANT_ID AS variant_id
  FROM links w JOIN crosswalk c ON c.participant_id = w.PARTICIPANT_ID
)
