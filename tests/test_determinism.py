"""Ids do not depend on how Spark partitions the work, and who and who_when share one numbering."""

from __future__ import annotations

import pytest

from cohortlake import jobs
from cohortlake.plans.catalogue import Catalogue

from .conftest import as_bag

JOBS = ["who", "who_when", "subsection_variable", "tree", "sub_section", "participant_crosswalk"]


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def run_with_partitions(spark, root, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return {name: as_bag(getattr(jobs, name)(spark, root).collect()) for name in JOBS}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_same_ids_at_any_partition_count(spark, root):
    assert run_with_partitions(spark, root, 1) == run_with_partitions(spark, root, 13)


def test_who_and_who_when_share_numbers(spark, root):
    cat = Catalogue(spark, root)
    who_numbers = {r["ll_nr"] for r in cat.who.collect()}
    assert {r["ll_nr"] for r in cat.crosswalk.collect()} <= who_numbers
    links = cat.who_when.collect()
    assert {r["ll_nr"] for r in links} <= who_numbers
    assert all("PARTICIPANT_ID" not in t.columns for t in cat.tables().values())
    assert sorted(r["id"] for r in links) == list(range(len(links)))
