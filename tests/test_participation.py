"""Participation counts on a few visits written out by hand, and estimates against exact counts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from cohortlake import jobs
from cohortlake.operators import visit_sets as operators
from cohortlake.operators.visit_sets import count_matches, count_pairs, visit_sets
from cohortlake.plans import participation

# Participant codes are made up for the test; P1 is listed twice, and P9 is unknown.
LINKS = [("P1", 1), ("P1", 1), ("P1", 2), ("P2", 2), ("P2", 3), ("P3", 3), ("P4", 1), ("P4", 2), ("P9", 1), (None, 1)]
PEOPLE = ["P1", "P1", "P2", "P3", "P4", "P5", None]


@pytest.fixture(scope="module")
def sets(spark):
    links = spark.createDataFrame(LINKS, "PARTICIPANT_ID string, VARIANT_ID long")
    return visit_sets(links, spark.createDataFrame([(p,) for p in PEOPLE], "PARTICIPANT_ID string"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_participants_with_equal_visits_are_one_row(sets):
    assert rows(sets) == [([1, 2], 3), ([2, 3], 1), ([3], 1)]
    assert rows(count_pairs(sets)) == [(1, 2, 3), (2, 3, 1)]


@pytest.mark.parametrize("lists_a_slice", [1, 100])
def test_matches_of_any_and_every_list(spark, sets, lists_a_slice):
    wanted = [("any", [[1, 3]]), ("both", [[1], [2]]), ("third", [[3, 9], [2]]), ("never", [[9]]), ("half", [[2], []])]
    got = count_matches(sets, spark.createDataFrame(wanted, "name string, lists array<array<long>>"), "name", lists_a_slice)
    assert rows(got) == [("any", 5, 5), ("both", 4, 3), ("half", 4, 0), ("third", 5, 1)]


def test_short_visit_sets_are_not_compared_with_lists(spark, sets, monkeypatch):
    monkeypatch.setattr(operators, "_count_slice", None)
    wanted = spark.createDataFrame([(k, [[k % 3, 2], [3]]) for k in range(4)], "name long, lists array<array<long>>")
    assert rows(count_matches(sets, wanted, "name")) == [(0, 5, 1), (1, 5, 1), (2, 5, 1), (3, 5, 1)]


def test_sets_meet_only_lists_that_share_a_visit(spark):
    long = spark.createDataFrame([(list(range(7, 21)), 3), (list(range(14, 28)), 4), ([-1], 5)], "visits array<long>, participants long")
    lists = pa.table({"lists": [[list(range(14 * k, 14 * k + 14)), [20]] for k in range(3000)]})
    tracemalloc.start()
    got = operators._count_slice(long, lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000  # a table of all lists by all visits takes 250 MB
    counts = {place: (some, every) for place, some, every in rows(got.groupBy("place").sum("some", "every"))}
    assert (len(counts), counts[0], counts[1], counts[2]) == (3000, (7, 3), (7, 7), (7, 0))


def test_complete_and_partial_participants(spark, sets):
    variables = [(10, None, None), (11, "1", 10), (11, "1", 10), (12, "2,3", 10), (20, "1", None), (21, None, 20), (31, "1", 30)]
    got = participation.complete_participants(spark.createDataFrame(variables, "id long, variants string, subvariable_of long"), sets)
    assert rows(got) == [(10, 2, 3, 2), (20, 1, 0, 0)]


def test_parts_of_a_variable_are_counted_at_any_length(spark, monkeypatch):
    short = spark.createDataFrame([([1, 2], 2), ([2, 3], 3), ([4], 5)], "visits array<long>, participants long")
    variables = [(10, None, None), (11, "1,4", 10), (12, "2", 10), (20, None, None), (21, ",".join(map(str, range(3, 20))), 20), (22, "2", 20)]
    schema = "id long, variants string, subvariable_of long"
    long = spark.createDataFrame([(list(range(1, 15)), 7)], "visits array<long>, participants long")
    got = participation.complete_participants(spark.createDataFrame(variables, schema), short.unionByName(long))
    assert rows(got) == [(10, 2, 9, 8), (20, 2, 10, 7)]
    monkeypatch.setattr(operators, "_count_slice", None)  # short sets and lists need no comparison
    assert rows(participation.complete_participants(spark.createDataFrame(variables[:3], schema), short)) == [(10, 2, 2, 8)]


def test_flow_between_rounds(spark):
    sets = spark.createDataFrame([([1, 2, 3], 5), ([1, 3], 7), ([2], 2), ([1, 9], 1), ([9], 4)], "visits array<long>, participants long")
    variant = spark.createDataFrame([(1, 100), (1, 100), (2, 200), (3, 300), (4, 400), (9, None)], "id long, assessment_id long")
    # (round, joined, continued, returned, paused, dropped out)
    assert rows(participation.participation_flow(sets, variant)) == [(100, 13, 0, 0, 0, 0), (200, 2, 5, 0, 7, 1), (300, 0, 5, 7, 0, 3)]


def test_subsection_reach_is_within_five_percent(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    links = {}
    for r in jobs.who_when(spark, root).select("variant_id", "ll_nr").distinct().collect():
        links.setdefault(r.variant_id, set()).add(r.ll_nr)
    lists = {r.id: [int(v) for v in r.variants.split(",")] for r in jobs.variable(spark, root).collect() if r.variants}
    visits = {r.id: set() for r in jobs.sub_section(spark, root).collect()}
    for r in jobs.subsection_variable(spark, root).collect():
        visits[r.subsection_id].update(lists.get(r.variable_id, []))
    sketches = f"{scratch}/sketches"
    for _ in range(2):  # the second time from the stored summaries
        got = {r.subsection_id: r for r in jobs.subsection_reach(spark, root, sketches=sketches).collect()}
        assert {k: r.visit_count for k, r in got.items()} == {k: len(v) for k, v in visits.items()}
        for k, wanted in visits.items():
            exact = len(set().union(*[links.get(v, set()) for v in wanted]))
            assert abs(got[k].approx_participants - exact) <= 0.05 * exact


def test_safe_counts_add_up(spark, data_dir):
    root = str(data_dir / "sf0.01")
    totals = {r.variant_id: r.participant_count for r in jobs.count_by_variant(spark, root).collect()}
    got = [r for r in jobs.safe_visit_counts(spark, root).collect() if r.level == "total"]
    assert {r.variant_id for r in got} == set(totals)
    assert all(r.participant_count in (None, totals[r.variant_id]) for r in got)
    assert any(r.participant_count for r in got) and not any(r.participant_count and r.participant_count < 10 for r in got)
