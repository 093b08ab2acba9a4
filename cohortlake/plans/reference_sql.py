"""Reference SQL for the jobs, kept as .sql files beside the code.

Each file states what one job returns, in plain SQL over the raw tables
registered as views under their own names. ``catalogue_tables.sql`` defines
the twelve tables of the latest release as common table expressions, and
``checks.sql`` adds the declared-schema checks. A job's file holds its extra
expressions (starting with a comma) and its final SELECT; a first line
``-- with: checks`` pulls in the check expressions as well. The tests run this
SQL in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_SHARED = ("catalogue_tables", "checks")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the shared table definitions, then its own SELECT."""
    parts = [(SQL_DIR / "catalogue_tables.sql").read_text().rstrip()]
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    first, _, rest = body.partition("\n")
    if first.startswith("-- with:"):
        for extra in first.removeprefix("-- with:").split(","):
            parts.append((SQL_DIR / f"{extra.strip()}.sql").read_text().strip())
        body = rest.strip()
    parts.append(body)
    return "\n".join(parts)
