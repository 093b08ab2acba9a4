SELECT id, name, label FROM variable
WHERE coalesce(contains(lower(CAST(id AS VARCHAR)), 'in') OR contains(lower(name), 'in') OR contains(lower(label), 'in'), false)
