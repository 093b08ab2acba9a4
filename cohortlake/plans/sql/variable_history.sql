, releases AS (
  SELECT RELEASE, row_number() OVER (ORDER BY RELEASE) AS pos FROM (SELECT DISTINCT RELEASE FROM cat_variable)
),
all_rows AS (
  SELECT VARIABLE_ID, LINE_NO, RELEASE,
    CASE WHEN VARIABLE_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE VARIABLE_NAME END AS VARIABLE_NAME,
    CASE WHEN LABEL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LABEL END AS LABEL,
    CASE WHEN DEFINITION_EN IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DEFINITION_EN END AS DEFINITION_EN,
    CASE WHEN DEFINITION_NL IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE DEFINITION_NL END AS DEFINITION_NL,
    SUBVARIABLE_OF,
    CASE WHEN SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SECTION_NAME END AS SECTION_NAME,
    CASE WHEN SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE SUBSECTION_NAME END AS SUBSECTION_NAME,
    CASE WHEN ALT_SECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SECTION_NAME END AS ALT_SECTION_NAME,
    CASE WHEN ALT_SUBSECTION_NAME IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ALT_SUBSECTION_NAME END AS ALT_SUBSECTION_NAME,
    CASE WHEN WIKI_HYPERLINK IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE WIKI_HYPERLINK END AS WIKI_HYPERLINK
  FROM cat_variable
),
firsts AS (
  SELECT a.*, r.pos, row(VARIABLE_NAME, LABEL, DEFINITION_EN, DEFINITION_NL, SUBVARIABLE_OF, SECTION_NAME, SUBSECTION_NAME, ALT_SECTION_NAME, ALT_SUBSECTION_NAME, WIKI_HYPERLINK) AS held
  FROM all_rows a JOIN releases r USING (RELEASE)
  QUALIFY row_number() OVER (PARTITION BY VARIABLE_ID, RELEASE ORDER BY LINE_NO) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(pos) OVER w = pos - 1 AND lag(held) OVER w IS NOT DISTINCT FROM held THEN 0 ELSE 1 END AS starts
  FROM firsts WINDOW w AS (PARTITION BY VARIABLE_ID ORDER BY pos)
),
versions AS (SELECT *, sum(starts) OVER (PARTITION BY VARIABLE_ID ORDER BY pos) AS version FROM marked),
ended AS (SELECT *, max(RELEASE) OVER (PARTITION BY VARIABLE_ID, version) AS last_release FROM versions)
SELECT VARIABLE_ID, CAST(version AS INTEGER) AS version, RELEASE AS first_release, last_release,
  last_release = (SELECT max(RELEASE) FROM cat_variable) AS current, VARIABLE_NAME, LABEL, DEFINITION_EN, DEFINITION_NL, SUBVARIABLE_OF, SECTION_NAME, SUBSECTION_NAME, ALT_SECTION_NAME, ALT_SUBSECTION_NAME, WIKI_HYPERLINK
FROM ended WHERE starts = 1
