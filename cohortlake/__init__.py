"""Spark jobs that turn raw releases of a cohort-study catalogue into a validated relational dataset.

The package is organised by what each part does:

- ``functions``: column expressions (null tokens, id lists, type checks).
- ``operators``: reusable DataFrame operators (gap-free numbering, role stacking,
  first-by-order, id lists, transitive closure, nesting).
- ``sources``: raw release tables, release choice, comma-separated input and
  tab-separated export.
- ``plans``: the twelve catalogue tables, the declared-schema checks, browse and
  count views, quality reports and versioned publishing.
- ``streaming``: per-visit counts kept current while participant links arrive.
- ``jobs``: one function per job, taking ``(spark, root)`` where ``root`` is the
  folder that holds the raw tables.
"""

__version__ = "0.1.0"
