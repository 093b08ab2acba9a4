"""The gate between two releases: what counts as a lost record, and what happens after a refusal."""

from __future__ import annotations

import pytest

from cohortlake import jobs
from cohortlake.plans import gate, publish

from .conftest import clean_release, write_tables


def releases(spark, folder, keep_links: int):
    """Two made-up releases, the second with only ``keep_links`` of the participant links."""
    tables = clean_release("2024-01")
    for name, (_, rows) in clean_release("2024-02").items():
        tables[name][1].extend(rows[:keep_links] if name == "cat_whowhen" else rows)
    return write_tables(spark, folder, tables)


def test_records_are_distinct_and_complete(spark):
    rows = [("a", "P1", 1), ("a", "P1", 1), ("a", "P2", 1), ("a", None, 1), ("a", "P3", None), ("b", "P2", 1), ("b", "p1", 1), ("c", "P1", 1)]
    links = spark.createDataFrame(rows, "RELEASE string, PARTICIPANT_ID string, VARIANT_ID long")
    columns = ("PARTICIPANT_ID", "VARIANT_ID")
    assert tuple(gate.compare_records(links, columns, "b", "a").first()) == (2, 2, 1, 1)
    assert tuple(gate.compare_records(links, columns, "b", None).first()) == (0, 2, 0, 2)
    assert tuple(gate.compare_records(links.limit(0), columns, "b", "a").first()) == (0, 0, 0, 0)


def test_an_accepted_release_is_published_and_a_refused_one_is_not(spark, scratch):
    target = f"{scratch}/published"
    root = releases(spark, f"{scratch}/whole", keep_links=3)
    assert all(r.accepted for r in jobs.release_guard(spark, root, target=target).collect())
    version = publish.current_manifest(spark, target)
    assert version["release"] == "2024-02"

    root = releases(spark, f"{scratch}/damaged", keep_links=2)
    got = {r.table_name: (r.old_count, r.lost_count, r.accepted) for r in jobs.release_guard(spark, root, target=target).collect()}
    assert len(got) == 9 and got.pop("cat_whowhen") == (3, 1, False) and all(accepted for *_, accepted in got.values())
    assert publish.current_manifest(spark, target) == version
    with pytest.raises(gate.ReleaseRefused, match="cat_whowhen"):
        jobs.release_guard(spark, root, target=target, refuse="raise")
    assert all(r.accepted for r in jobs.release_guard(spark, root, max_loss=34, target=target).collect())
    assert publish.current_manifest(spark, target)["version"] > version["version"]
