-- with: checks
, own AS (SELECT entity, key FROM conform_types UNION SELECT entity, key FROM check_required UNION SELECT entity, key FROM check_unique),
good_variant AS (SELECT id FROM variant WHERE CAST(id AS VARCHAR) NOT IN (SELECT key FROM own WHERE entity = 'variant' AND key IS NOT NULL) AND id IS NOT NULL),
good_who AS (SELECT ll_nr FROM who WHERE CAST(ll_nr AS VARCHAR) NOT IN (SELECT key FROM own WHERE entity = 'who' AND key IS NOT NULL)),
sound AS (SELECT id, subvariable_of, variants FROM variable WHERE CAST(id AS VARCHAR) NOT IN (SELECT key FROM own WHERE entity = 'variable' AND key IS NOT NULL) AND id IS NOT NULL),
listed AS (SELECT id, CAST(unnest(string_split(variants, ',')) AS BIGINT) AS variant_id FROM sound WHERE variants IS NOT NULL),
gone AS (
  WITH RECURSIVE g AS (
    SELECT id FROM (
      SELECT id FROM sound WHERE subvariable_of IS NOT NULL AND subvariable_of NOT IN (SELECT id FROM sound)
      UNION SELECT id FROM listed WHERE variant_id NOT IN (SELECT id FROM good_variant))
    UNION SELECT s.id FROM sound s JOIN g ON s.subvariable_of = g.id
  ) SELECT id FROM g
),
good_variable AS (SELECT id FROM sound WHERE id NOT IN (SELECT id FROM gone)),
bridge AS (
  SELECT *, CAST(id AS VARCHAR) IN (SELECT key FROM own WHERE entity = 'subsection_variable') AS bad FROM subsection_variable
),
options AS (
  SELECT *, variable IS NULL OR variable NOT BETWEEN -2147483648 AND 2147483647 OR coalesce(code NOT BETWEEN -2147483648 AND 2147483647, false) AS bad FROM variable_enum
),
visits AS (SELECT *, coalesce(CAST(id AS VARCHAR) IN (SELECT key FROM own WHERE entity = 'who_when'), false) AS bad FROM who_when)
SELECT 'age_group' AS entity, CAST(id AS VARCHAR) AS key, 'own' AS cause FROM age_group x WHERE EXISTS (SELECT 1 FROM own o WHERE o.entity = 'age_group' AND o.key IS NOT DISTINCT FROM CAST(x.id AS VARCHAR))
UNION ALL SELECT 'gender_group', CAST(id AS VARCHAR), 'own' FROM gender_group x WHERE EXISTS (SELECT 1 FROM own o WHERE o.entity = 'gender_group' AND o.key IS NOT DISTINCT FROM CAST(x.id AS VARCHAR))
UNION ALL SELECT 'assessment', CAST(id AS VARCHAR), 'own' FROM assessment x WHERE EXISTS (SELECT 1 FROM own o WHERE o.entity = 'assessment' AND o.key IS NOT DISTINCT FROM CAST(x.id AS VARCHAR))
UNION ALL SELECT 'variant', CAST(id AS VARCHAR), 'own' FROM variant x WHERE EXISTS (SELECT 1 FROM own o WHERE o.entity = 'variant' AND o.key IS NOT DISTINCT FROM CAST(x.id AS VARCHAR))
UNION ALL SELECT 'who', CAST(ll_nr AS VARCHAR), 'own' FROM who WHERE ll_nr NOT IN (SELECT ll_nr FROM good_who)
UNION ALL SELECT 'variable', CAST(id AS VARCHAR), 'own' FROM variable WHERE id IS NULL OR id NOT IN (SELECT id FROM sound)
UNION ALL SELECT 'variable', CAST(id AS VARCHAR), 'reference' FROM gone
UNION ALL SELECT 'subsection_variable', CAST(id AS VARCHAR), CASE WHEN bad THEN 'own' ELSE 'reference' END FROM bridge WHERE bad OR variable_id NOT IN (SELECT id FROM good_variable)
UNION ALL SELECT 'variable_enum', CAST(variable AS VARCHAR), CASE WHEN bad THEN 'own' ELSE 'reference' END FROM options WHERE bad OR variable NOT IN (SELECT id FROM good_variable)
UNION ALL SELECT 'who_when', CAST(id AS VARCHAR), CASE WHEN bad THEN 'own' ELSE 'reference' END FROM visits
  WHERE bad OR ll_nr NOT IN (SELECT ll_nr FROM good_who) OR variant_id NOT IN (SELECT id FROM good_variant)
