-- Declared-schema checks of the twelve tables, one CTE per check.
, typed AS (
  SELECT 'age_group' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM age_group
  UNION ALL
  SELECT 'gender_group' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM gender_group
  UNION ALL
  SELECT 'assessment' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM assessment
  UNION ALL
  SELECT 'section' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM section
  UNION ALL
  SELECT 'sub_section' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM sub_section
  UNION ALL
  SELECT 'tree' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM tree
  UNION ALL
  SELECT 'tree' AS entity, 'section_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(section_id AS VARCHAR) AS value, 'int' AS kind FROM tree
  UNION ALL
  SELECT 'tree' AS entity, 'subsection_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(subsection_id AS VARCHAR) AS value, 'int' AS kind FROM tree
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM subsection_variable
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'subsection_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(subsection_id AS VARCHAR) AS value, 'int' AS kind FROM subsection_variable
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'variable_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(variable_id AS VARCHAR) AS value, 'int' AS kind FROM subsection_variable
  UNION ALL
  SELECT 'variable_enum' AS entity, 'variable' AS attribute, CAST(variable AS VARCHAR) AS key, CAST(variable AS VARCHAR) AS value, 'int' AS kind FROM variable_enum
  UNION ALL
  SELECT 'variable_enum' AS entity, 'code' AS attribute, CAST(variable AS VARCHAR) AS key, CAST(code AS VARCHAR) AS value, 'int' AS kind FROM variable_enum
  UNION ALL
  SELECT 'variant' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM variant
  UNION ALL
  SELECT 'variant' AS entity, 'assessment_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(assessment_id AS VARCHAR) AS value, 'int' AS kind FROM variant
  UNION ALL
  SELECT 'variable' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM variable
  UNION ALL
  SELECT 'variable' AS entity, 'subvariable_of' AS attribute, CAST(id AS VARCHAR) AS key, CAST(subvariable_of AS VARCHAR) AS value, 'int' AS kind FROM variable
  UNION ALL
  SELECT 'who' AS entity, 'll_nr' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(ll_nr AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who' AS entity, 'gender_group' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(gender_group AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who' AS entity, 'age_group_at_1a' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(age_group_at_1a AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who' AS entity, 'age_group_at_2a' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(age_group_at_2a AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who' AS entity, 'age_group_at_3a' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(age_group_at_3a AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who' AS entity, 'year_of_birth' AS attribute, CAST(ll_nr AS VARCHAR) AS key, CAST(year_of_birth AS VARCHAR) AS value, 'int' AS kind FROM who
  UNION ALL
  SELECT 'who', 'subcohortgwas_group', CAST(ll_nr AS VARCHAR), CAST(subcohortgwas_group AS VARCHAR), 'bool' FROM who
  UNION ALL
  SELECT 'who', 'subcohortugli_group', CAST(ll_nr AS VARCHAR), CAST(subcohortugli_group AS VARCHAR), 'bool' FROM who
  UNION ALL
  SELECT 'who', 'subcohortdeep_group', CAST(ll_nr AS VARCHAR), CAST(subcohortdeep_group AS VARCHAR), 'bool' FROM who
  UNION ALL
  SELECT 'who', 'subcohortdag3_group', CAST(ll_nr AS VARCHAR), CAST(subcohortdag3_group AS VARCHAR), 'bool' FROM who
  UNION ALL
  SELECT 'who_when' AS entity, 'id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(id AS VARCHAR) AS value, 'int' AS kind FROM who_when
  UNION ALL
  SELECT 'who_when' AS entity, 'll_nr' AS attribute, CAST(id AS VARCHAR) AS key, CAST(ll_nr AS VARCHAR) AS value, 'int' AS kind FROM who_when
  UNION ALL
  SELECT 'who_when' AS entity, 'variant_id' AS attribute, CAST(id AS VARCHAR) AS key, CAST(variant_id AS VARCHAR) AS value, 'int' AS kind FROM who_when
),
conform_types AS (
  SELECT entity, attribute, 'type' AS rule, key, value FROM typed
  WHERE value IS NOT NULL AND CASE WHEN kind = 'int' THEN NOT (regexp_full_match(value, '-?[0-9]+') AND coalesce(TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)) ELSE lower(value) NOT IN ('0', '1', 'true', 'false') END
),
check_required AS (
  SELECT 'age_group' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM age_group WHERE id IS NULL
  UNION ALL
  SELECT 'age_group' AS entity, 'name' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM age_group WHERE name IS NULL
  UNION ALL
  SELECT 'gender_group' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM gender_group WHERE id IS NULL
  UNION ALL
  SELECT 'gender_group' AS entity, 'name' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM gender_group WHERE name IS NULL
  UNION ALL
  SELECT 'assessment' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM assessment WHERE id IS NULL
  UNION ALL
  SELECT 'assessment' AS entity, 'name' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM assessment WHERE name IS NULL
  UNION ALL
  SELECT 'section' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM section WHERE id IS NULL
  UNION ALL
  SELECT 'sub_section' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM sub_section WHERE id IS NULL
  UNION ALL
  SELECT 'tree' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM tree WHERE id IS NULL
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM subsection_variable WHERE id IS NULL
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'subsection_id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM subsection_variable WHERE subsection_id IS NULL
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'variable_id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM subsection_variable WHERE variable_id IS NULL
  UNION ALL
  SELECT 'variable_enum' AS entity, 'variable' AS attribute, 'required' AS rule, CAST(variable AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM variable_enum WHERE variable IS NULL
  UNION ALL
  SELECT 'variant' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM variant WHERE id IS NULL
  UNION ALL
  SELECT 'variable' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM variable WHERE id IS NULL
  UNION ALL
  SELECT 'variable' AS entity, 'name' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM variable WHERE name IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'll_nr' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE ll_nr IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'gender_group' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE gender_group IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'year_of_birth' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE year_of_birth IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'subcohortgwas_group' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE subcohortgwas_group IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'subcohortugli_group' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE subcohortugli_group IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'subcohortdeep_group' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE subcohortdeep_group IS NULL
  UNION ALL
  SELECT 'who' AS entity, 'subcohortdag3_group' AS attribute, 'required' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who WHERE subcohortdag3_group IS NULL
  UNION ALL
  SELECT 'who_when' AS entity, 'id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who_when WHERE id IS NULL
  UNION ALL
  SELECT 'who_when' AS entity, 'll_nr' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who_when WHERE ll_nr IS NULL
  UNION ALL
  SELECT 'who_when' AS entity, 'variant_id' AS attribute, 'required' AS rule, CAST(id AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS value FROM who_when WHERE variant_id IS NULL
),
check_unique AS (
  SELECT 'age_group' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM age_group WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'gender_group' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM gender_group WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'assessment' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM assessment WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'section' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM section WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'sub_section' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM sub_section WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'tree' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM tree WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM subsection_variable WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'variant' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM variant WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'variable' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM variable WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'who' AS entity, 'll_nr' AS attribute, 'unique' AS rule, CAST(ll_nr AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM who WHERE ll_nr IS NOT NULL GROUP BY ll_nr HAVING count(*) > 1
  UNION ALL
  SELECT 'who_when' AS entity, 'id' AS attribute, 'unique' AS rule, CAST(id AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value FROM who_when WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
),
check_references AS (
  SELECT 'tree' AS entity, 'section_id' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(section_id AS VARCHAR) AS value FROM tree x
  WHERE x.section_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM section y WHERE y.id = x.section_id)
  UNION ALL
  SELECT 'tree' AS entity, 'subsection_id' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(subsection_id AS VARCHAR) AS value FROM tree x
  WHERE x.subsection_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sub_section y WHERE y.id = x.subsection_id)
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'subsection_id' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(subsection_id AS VARCHAR) AS value FROM subsection_variable x
  WHERE x.subsection_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sub_section y WHERE y.id = x.subsection_id)
  UNION ALL
  SELECT 'subsection_variable' AS entity, 'variable_id' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(variable_id AS VARCHAR) AS value FROM subsection_variable x
  WHERE x.variable_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM variable y WHERE y.id = x.variable_id)
  UNION ALL
  SELECT 'variable_enum' AS entity, 'variable' AS attribute, 'reference' AS rule, CAST(variable AS VARCHAR) AS key, CAST(variable AS VARCHAR) AS value FROM variable_enum x
  WHERE x.variable IS NOT NULL AND NOT EXISTS (SELECT 1 FROM variable y WHERE y.id = x.variable)
  UNION ALL
  SELECT 'variable' AS entity, 'subvariable_of' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(subvariable_of AS VARCHAR) AS value FROM variable x
  WHERE x.subvariable_of IS NOT NULL AND NOT EXISTS (SELECT 1 FROM variable y WHERE y.id = x.subvariable_of)
  UNION ALL
  SELECT 'who_when' AS entity, 'll_nr' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(ll_nr AS VARCHAR) AS value FROM who_when x
  WHERE x.ll_nr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM who y WHERE y.ll_nr = x.ll_nr)
  UNION ALL
  SELECT 'who_when' AS entity, 'variant_id' AS attribute, 'reference' AS rule, CAST(id AS VARCHAR) AS key, CAST(variant_id AS VARCHAR) AS value FROM who_when x
  WHERE x.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM variant y WHERE y.id = x.variant_id)
),
variant_links AS (
  SELECT variable_id, variant_id, variant_id IN (SELECT id FROM variant WHERE id IS NOT NULL) AS found
  FROM (SELECT id AS variable_id, CAST(unnest(string_split(variants, ',')) AS BIGINT) AS variant_id
        FROM variable WHERE variants IS NOT NULL AND variants <> '') e
)
