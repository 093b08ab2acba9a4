, names AS (
  SELECT max(RELEASE) AS new, (SELECT max(RELEASE) FROM cat_variable WHERE RELEASE < (SELECT max(RELEASE) FROM cat_variable)) AS old FROM cat_variable
),
records AS (
  SELECT 'cat_agegroup' AS table_name, RELEASE, CAST(AGEGROUP_ID AS VARCHAR) AS a, '' AS b FROM cat_agegroup
  UNION SELECT 'cat_gender', RELEASE, CAST(GENDER_ID AS VARCHAR), '' FROM cat_gender
  UNION SELECT 'cat_assessment', RELEASE, CAST(ASSESSMENT_ID AS VARCHAR), '' FROM cat_assessment
  UNION SELECT 'cat_variant', RELEASE, CAST(VARIANT_ID AS VARCHAR), '' FROM cat_variant
  UNION SELECT 'cat_variable', RELEASE, CAST(VARIABLE_ID AS VARCHAR), '' FROM cat_variable
  UNION SELECT 'cat_enumeration', RELEASE, CAST(VARIABLE_ID AS VARCHAR), CAST(ENUMERATION_CODE AS VARCHAR) FROM cat_enumeration
  UNION SELECT 'cat_whatwhen', RELEASE, CAST(VARIABLE_ID AS VARCHAR), CAST(VARIANT_ID AS VARCHAR) FROM cat_whatwhen
  UNION SELECT 'cat_who', RELEASE, PARTICIPANT_ID, '' FROM cat_who WHERE PARTICIPANT_ID NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
  UNION SELECT 'cat_whowhen', RELEASE, PARTICIPANT_ID, CAST(VARIANT_ID AS VARCHAR) FROM cat_whowhen WHERE PARTICIPANT_ID NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
),
placed AS (
  SELECT table_name, a, b, coalesce(bool_or(RELEASE = old), false) AS was, bool_or(RELEASE = new) AS still
  FROM records, names WHERE a IS NOT NULL AND b IS NOT NULL AND (RELEASE = new OR RELEASE = old) GROUP BY ALL
),
tables AS (
  SELECT unnest(['cat_agegroup', 'cat_gender', 'cat_assessment', 'cat_variant', 'cat_variable', 'cat_enumeration', 'cat_whatwhen', 'cat_who', 'cat_whowhen']) AS table_name
)
SELECT table_name, count_if(was) AS old_count, count_if(still) AS new_count, count_if(was AND NOT still) AS lost_count,
  count_if(still AND NOT was) AS added_count, 100 * count_if(was AND NOT still) <= 10 * count_if(was) AS accepted
FROM tables LEFT JOIN placed USING (table_name) GROUP BY table_name
