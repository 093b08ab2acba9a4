SELECT id, nullif(name, '') AS name, nullif(label, '') AS label, nullif(variants, '') AS variants,
       nullif(definition_en, '') AS definition_en, nullif(definition_nl, '') AS definition_nl, subvariable_of,
       nullif(subsections, '') AS subsections
FROM variable
