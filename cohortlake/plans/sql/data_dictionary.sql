SELECT 'age_group' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "age_group"
UNION ALL SELECT 'age_group' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "age_group"
UNION ALL SELECT 'gender_group' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "gender_group"
UNION ALL SELECT 'gender_group' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "gender_group"
UNION ALL SELECT 'assessment' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "assessment"
UNION ALL SELECT 'assessment' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "assessment"
UNION ALL SELECT 'section' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "section"
UNION ALL SELECT 'section' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "section"
UNION ALL SELECT 'sub_section' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "sub_section"
UNION ALL SELECT 'sub_section' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "sub_section"
UNION ALL SELECT 'sub_section' AS entity, 'wiki' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(wiki) AS null_count, count(DISTINCT wiki) AS distinct_count FROM "sub_section"
UNION ALL SELECT 'tree' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "tree"
UNION ALL SELECT 'tree' AS entity, 'section_id' AS attribute, 'xref' AS data_type, 'section' AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(section_id) AS null_count, count(DISTINCT section_id) AS distinct_count FROM "tree"
UNION ALL SELECT 'tree' AS entity, 'subsection_id' AS attribute, 'xref' AS data_type, 'sub_section' AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(subsection_id) AS null_count, count(DISTINCT subsection_id) AS distinct_count FROM "tree"
UNION ALL SELECT 'subsection_variable' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "subsection_variable"
UNION ALL SELECT 'subsection_variable' AS entity, 'subsection_id' AS attribute, 'xref' AS data_type, 'sub_section' AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(subsection_id) AS null_count, count(DISTINCT subsection_id) AS distinct_count FROM "subsection_variable"
UNION ALL SELECT 'subsection_variable' AS entity, 'variable_id' AS attribute, 'xref' AS data_type, 'variable' AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(variable_id) AS null_count, count(DISTINCT variable_id) AS distinct_count FROM "subsection_variable"
UNION ALL SELECT 'variable_enum' AS entity, 'variable' AS attribute, 'xref' AS data_type, 'variable' AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(variable) AS null_count, count(DISTINCT variable) AS distinct_count FROM "variable_enum"
UNION ALL SELECT 'variable_enum' AS entity, 'code' AS attribute, 'int' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(code) AS null_count, count(DISTINCT code) AS distinct_count FROM "variable_enum"
UNION ALL SELECT 'variable_enum' AS entity, 'label_nl' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(label_nl) AS null_count, count(DISTINCT label_nl) AS distinct_count FROM "variable_enum"
UNION ALL SELECT 'variable_enum' AS entity, 'label_en' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(label_en) AS null_count, count(DISTINCT label_en) AS distinct_count FROM "variable_enum"
UNION ALL SELECT 'variant' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "variant"
UNION ALL SELECT 'variant' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "variant"
UNION ALL SELECT 'variant' AS entity, 'assessment_id' AS attribute, 'int' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(assessment_id) AS null_count, count(DISTINCT assessment_id) AS distinct_count FROM "variant"
UNION ALL SELECT 'variable' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'name' AS attribute, 'string' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'label' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(label) AS null_count, count(DISTINCT label) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'variants' AS attribute, 'mref' AS data_type, 'variant' AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(variants) AS null_count, count(DISTINCT variants) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'definition_en' AS attribute, 'text' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(definition_en) AS null_count, count(DISTINCT definition_en) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'definition_nl' AS attribute, 'text' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(definition_nl) AS null_count, count(DISTINCT definition_nl) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'subvariable_of' AS attribute, 'xref' AS data_type, 'variable' AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(subvariable_of) AS null_count, count(DISTINCT subvariable_of) AS distinct_count FROM "variable"
UNION ALL SELECT 'variable' AS entity, 'subsections' AS attribute, 'string' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(subsections) AS null_count, count(DISTINCT subsections) AS distinct_count FROM "variable"
UNION ALL SELECT 'who' AS entity, 'll_nr' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(ll_nr) AS null_count, count(DISTINCT ll_nr) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'gender_group' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(gender_group) AS null_count, count(DISTINCT gender_group) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'age_group_at_1a' AS attribute, 'int' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(age_group_at_1a) AS null_count, count(DISTINCT age_group_at_1a) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'age_group_at_2a' AS attribute, 'int' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(age_group_at_2a) AS null_count, count(DISTINCT age_group_at_2a) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'age_group_at_3a' AS attribute, 'int' AS data_type, NULL AS refers_to, FALSE AS required, FALSE AS is_key, count(*) - count(age_group_at_3a) AS null_count, count(DISTINCT age_group_at_3a) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'year_of_birth' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(year_of_birth) AS null_count, count(DISTINCT year_of_birth) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'subcohortgwas_group' AS attribute, 'bool' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(subcohortgwas_group) AS null_count, count(DISTINCT subcohortgwas_group) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'subcohortugli_group' AS attribute, 'bool' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(subcohortugli_group) AS null_count, count(DISTINCT subcohortugli_group) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'subcohortdeep_group' AS attribute, 'bool' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(subcohortdeep_group) AS null_count, count(DISTINCT subcohortdeep_group) AS distinct_count FROM "who"
UNION ALL SELECT 'who' AS entity, 'subcohortdag3_group' AS attribute, 'bool' AS data_type, NULL AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(subcohortdag3_group) AS null_count, count(DISTINCT subcohortdag3_group) AS distinct_count FROM "who"
UNION ALL SELECT 'who_when' AS entity, 'id' AS attribute, 'int' AS data_type, NULL AS refers_to, TRUE AS required, TRUE AS is_key, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM "who_when"
UNION ALL SELECT 'who_when' AS entity, 'll_nr' AS attribute, 'xref' AS data_type, 'who' AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(ll_nr) AS null_count, count(DISTINCT ll_nr) AS distinct_count FROM "who_when"
UNION ALL SELECT 'who_when' AS entity, 'variant_id' AS attribute, 'xref' AS data_type, 'variant' AS refers_to, TRUE AS required, FALSE AS is_key, count(*) - count(variant_id) AS null_count, count(DISTINCT variant_id) AS distinct_count FROM "who_when"
