"""Gap-free numbering: ids are exactly 0..n-1 in the given order, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlake.operators.numbering import dense_number, number_in_blocks


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ids_follow_order_without_gaps(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(-50, 50), i, rng.choice(["a", "B", " b", "é", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, line long, s string").repartition(partitions)
    got = dense_number(df, ["k", "line"], "id").collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(len(rows)))
    by_id = [(r["k"], r["line"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == sorted((k, line) for k, line, _ in rows)


def test_nulls_come_first_and_text_sorts_by_code_point(spark):
    names = ["lifestyle", "Lab", " Lab", None, "Lifestyle", "Ärzte", "zeta"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r["name"] for r in sorted(dense_number(df, ["name"], "id").collect(), key=lambda r: r["id"])]
    assert got == [None] + sorted(n for n in names if n is not None)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert dense_number(df, ["k"], "id").count() == 0


def test_file_order_is_numbered_without_a_sort(spark, tmp_path):
    lines = [f"{k},{'x' * (k % 50)}" for k in range(3000)]
    for part in range(3):
        (tmp_path / f"part-{part}.csv").write_text("\n".join(lines[part * 1000 : part * 1000 + 1000]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # several blocks a file
    try:
        read = spark.read.schema("k long, s string").csv(str(tmp_path))
        rows = read.select("k", "_metadata.file_path", "_metadata.file_block_start").withColumn("row", F.monotonically_increasing_id())
        got = number_in_blocks(rows, ["file_path", "file_block_start"], "row", "n")
        assert sorted((r.k, r.n) for r in got.collect()) == [(k, k) for k in range(3000)]
        assert got.select("file_path", "file_block_start").distinct().count() > 3
        assert "rangepartitioning" not in got._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
