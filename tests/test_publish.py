"""Publishing: a clean catalogue becomes one complete version; faults and stopped runs never show."""

from __future__ import annotations

import os

from cohortlake import jobs
from cohortlake.plans import publish
from cohortlake.plans.catalogue import TABLE_NAMES

from .conftest import clean_release, write_tables

def counts_of(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def published_rows(spark, target, table):
    return sorted(map(tuple, publish.read_published(spark, target, table).collect()), key=repr)


def test_clean_release_is_published_whole(spark, scratch):
    root = write_tables(spark, f"{scratch}/raw", clean_release("2024-01-01"))
    target = f"{scratch}/published"
    counts = counts_of(jobs.catalogue_build(spark, root, target=target))
    assert set(counts) == set(TABLE_NAMES)
    manifest = publish.current_manifest(spark, target)
    assert manifest["release"] == "2024-01-01" and manifest["tables"] == counts
    for name in TABLE_NAMES:
        df = publish.read_published(spark, target, name)
        assert df.count() == counts[name]
        assert "PARTICIPANT_ID" not in df.columns and "participant_id" not in df.columns
        assert os.path.isdir(f"{target}/versions/{manifest['version']}/tsv/{name}")
    assert published_rows(spark, target, "who_when") == [(0, 0, 102), (1, 1, 101)]


def test_faulty_release_is_refused_and_old_version_stays(spark, scratch):
    root = write_tables(spark, f"{scratch}/raw", clean_release("2024-01-01"))
    target = f"{scratch}/published"
    jobs.catalogue_build(spark, root, target=target)
    before = publish.current_manifest(spark, target)
    bad_root = write_tables(spark, f"{scratch}/raw-bad", clean_release("2024-01-01", extra_variable_id=3_000_000_000))
    counts = counts_of(jobs.catalogue_build(spark, bad_root, target=target))
    assert counts["variable"] == 3
    assert publish.current_manifest(spark, target) == before
    report = jobs.validation_report(spark, bad_root).collect()
    assert ("variable", "id", "type", "3000000000", "3000000000") in [tuple(r) for r in report]
    debug = {r["table_name"]: r["violation_count"] for r in jobs.catalogue_debug_run(spark, bad_root).collect()}
    assert debug["variable"] >= 1 and debug["who"] == 0
    assert publish.current_manifest(spark, target) == before


def test_rerun_after_a_stopped_run_publishes_same_ids(spark, scratch):
    root = write_tables(spark, f"{scratch}/raw", clean_release("2024-01-01"))
    target = f"{scratch}/published"
    jobs.catalogue_build(spark, root, target=target)
    first = publish.current_manifest(spark, target)
    expected = {name: published_rows(spark, target, name) for name in TABLE_NAMES}
    # A run that stopped after writing some tables leaves a version folder without a manifest.
    leftover = publish.version_path(target, publish.new_version_name("2024-01-01"))
    spark.createDataFrame([(99, 99, 99)], "id long, ll_nr long, variant_id long").write.parquet(f"{leftover}/who_when")
    assert publish.current_manifest(spark, target) == first
    jobs.catalogue_restart(spark, root, target=target)
    second = publish.current_manifest(spark, target)
    assert second["version"] != first["version"] and second["version"] != leftover.rsplit("/", 1)[-1]
    assert {name: published_rows(spark, target, name) for name in TABLE_NAMES} == expected


def test_version_names_rise_when_the_clock_goes_back(monkeypatch):
    first = publish.new_version_name("2024-01-01")
    monkeypatch.setattr(publish.time, "time", lambda: 1.0)
    assert publish.new_version_name("2024-01-01", first) > first
