"""Release choice and inventory over more releases than the flag window."""

from __future__ import annotations

from cohortlake import jobs

from .conftest import clean_release, write_tables

# Made-up release names; '2024-9-1' sorts after '2024-10-01' as text.
RELEASES = ["2019-01-01", "2020-01-01", "2021-01-01", "2022-01-01", "2023-12-01", "2024-10-01", "2024-9-1"]


def many_releases(spark, folder):
    tables = {}
    for release in RELEASES:
        for name, (schema, rows) in clean_release(release).items():
            tables.setdefault(name, (schema, []))[1].extend(rows)
    return write_tables(spark, folder, tables)


def test_inventory_ranks_by_text_and_flags_five(spark, scratch):
    root = many_releases(spark, f"{scratch}/raw")
    rows = jobs.release_inventory(spark, root).collect()
    assert len(rows) == 9 * len(RELEASES)
    rank = {r["release"]: r["rank"] for r in rows}
    assert rank == {name: i + 1 for i, name in enumerate(sorted(RELEASES, reverse=True))}
    assert rank["2024-9-1"] == 1 and rank["2024-10-01"] == 2
    recent = {r["release"] for r in rows if r["recent"]}
    assert recent == set(sorted(RELEASES, reverse=True)[:5])
    counts = {(r["release"], r["table_name"]): r["row_count"] for r in rows}
    assert counts[("2019-01-01", "cat_whowhen")] == 3 and counts[("2024-9-1", "cat_variable")] == 2
    assert jobs.release_select(spark, root).collect()[0]["release"] == "2024-9-1"
    diff = jobs.release_diff(spark, root).collect()
    assert diff == []  # identical content in the two latest releases
