"""Versions and number maps over releases written out by hand."""

from __future__ import annotations

from cohortlake.plans import history

from .conftest import VARIABLE


def variable(line: int, release: str, number: int, label: str | None) -> tuple:
    return (line, release, number, f"v{number}", label, None, None, None, "Lab", None, None, None, None)


def test_versions_end_with_a_change_or_an_absence(spark):
    rows = [
        variable(1, "r1", 1, "a"), variable(2, "r2", 1, "a"), variable(1, "r3", 1, "b"), variable(7, "r4", 1, "b"),
        variable(1, "r1", 2, None), variable(3, "r3", 2, None), variable(5, "r3", 2, "a repeat that does not count"), variable(4, "r4", 2, None),
        variable(9, "r2", 3, "x"),
    ]
    got = history.variable_history(spark.createDataFrame(rows, VARIABLE).repartition(3))
    found = sorted((r.VARIABLE_ID, r.version, r.first_release, r.last_release, r.current, r.LABEL) for r in got.collect())
    assert found == [
        (1, 1, "r1", "r2", False, "a"), (1, 2, "r3", "r4", True, "b"),
        (2, 1, "r1", "r1", False, None), (2, 2, "r3", "r4", True, None),
        (3, 1, "r2", "r2", False, "x"),
    ]
    plan = got._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "hashpartitioning(VARIABLE_ID" in plan and plan.count("hashpartitioning(VARIABLE_ID") == 1


def test_rows_of_a_release_do_not_meet_in_one_task(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent around
    try:
        got = history.variable_history(spark.createDataFrame([variable(1, "r1", 1, "a"), variable(1, "r2", 1, "a")], VARIABLE))
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert [(r.version, r.first_release, r.last_release, r.current) for r in got.collect()] == [(1, "r1", "r2", True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_participants_map_to_their_lowest_number(spark):
    schema = "ll_nr long, PARTICIPANT_ID string"
    old = spark.createDataFrame([(0, "A"), (1, "A"), (2, None), (3, "B")], schema)
    new = spark.createDataFrame([(0, None), (4, "A"), (2, "A"), (5, "C")], schema)
    got = history.map_numbers(old, new, "who", "ll_nr", "PARTICIPANT_ID")
    assert got.columns == ["entity", "old_id", "new_id"]
    assert sorted(map(tuple, got.collect())) == [("who", 0, 2), ("who", 1, 2), ("who", 2, None), ("who", 3, None)]
