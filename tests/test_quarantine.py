"""The fault-free part of a small faulty release, with every fault written out."""

from __future__ import annotations

from cohortlake import jobs
from cohortlake.plans import publish, quarantine, validation

from .conftest import clean_release, write_tables

BIG = 2**40


def faulty_release(release: str) -> dict:
    """The clean release plus faulty rows; participant codes are made up for the test."""
    tables = clean_release(release)

    def variable(line, number, parent, subsection="Blood"):
        return (line, release, number, f"v{number}", None, None, None, parent, "Lab", subsection, None, None, None)

    tables["cat_variable"][1].extend(
        [
            variable(10, BIG, None),  # the id does not fit 32 bits
            variable(11, 20, BIG), variable(12, 21, 20), variable(13, 22, 21),  # refers to it, and a chain below
            variable(14, 30, 31), variable(15, 31, 30),  # a sound circle
            variable(16, 40, None), variable(17, 40, None),  # a repeated key
            variable(18, 50, 999),  # a missing parent
            variable(19, 60, None),  # measured at an unknown visit
        ]
    )
    tables["cat_whatwhen"][1].append((9, release, 60, 777))
    tables["cat_enumeration"][1].extend([(9, release, 22, 1, "a", "b"), (10, release, 30, 1, "a", "b"), (11, release, 30, BIG, "a", "b")])
    tables["cat_who"][1].append((9, release, "LL0000000003", None, 1, None, None, "1975", "0", "1", "0", "1"))  # no gender
    tables["cat_whowhen"][1].append((9, release, "LL0000000003", 101))
    return tables


def test_only_faulty_rows_and_those_that_depend_on_them_are_set_aside(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "raw"), faulty_release("r1"))
    target, aside = str(tmp_path / "published"), str(tmp_path / "aside")
    got = [tuple(r) for r in jobs.catalogue_quarantine(spark, root, target=target, aside=aside).collect()]
    by_table = {}
    for entity, key, cause in got:
        by_table.setdefault(entity, []).append((key, cause))
    assert sorted(by_table["variable"]) == sorted(
        [(k, "own") for k in (str(BIG), "20", "40", "40")] + [(k, "reference") for k in ("21", "22", "50", "60")]
    )
    assert sorted(by_table["variable_enum"]) == [("22", "reference"), ("30", "own")]
    assert by_table["who"] == [("2", "own")] and by_table["who_when"] == [("2", "reference")]
    assert set(by_table) == {"variable", "variable_enum", "who", "who_when", "subsection_variable"}
    kept = sorted(r.id for r in publish.read_published(spark, target, "variable").collect())
    assert kept == [10, 11, 30, 31]
    assert {r.variable_id for r in publish.read_published(spark, target, "subsection_variable").collect()} == set(kept)
    assert spark.read.parquet(f"{aside}/violations").count() > 0
    assert spark.read.parquet(f"{aside}/variable").count() == len(by_table["variable"])


def test_tables_are_settled_after_those_they_refer_to():
    order = quarantine.settling_order()
    assert order.index("variant") < order.index("variable") < order.index("variable_enum") and len(order) == 12


def test_many_keys_are_not_sent_to_every_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(validation, "MANY_KEYS", 100)
    for n, join in ((50, "BroadcastHashJoin"), (500, "SortMergeJoin")):
        spark.range(n).selectExpr("id", "cast(null as string) _cause").write.parquet(f"{tmp_path}/{n}")
        keys = quarantine._sound_keys(spark.read.parquet(f"{tmp_path}/{n}"), "id")
        rows = spark.range(900).withColumnRenamed("id", "_target").join(keys, "_target", "left")
        assert join in rows._jdf.queryExecution().executedPlan().toString()
