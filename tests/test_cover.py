"""Visit lists that cover a subsection, against the same choice made one by one in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortlake import jobs
from cohortlake.plans import cover


def picked(members: dict[int, set]) -> list[tuple]:
    """(step, visit, new variables) for variables given with their visits."""
    left, rows = dict(members), []
    while left:
        votes = Counter(v for visits in left.values() for v in visits)
        best = min(votes, key=lambda v: (-votes[v], v))
        rows.append((len(rows) + 1, best, votes[best]))
        left = {k: visits for k, visits in left.items() if best not in visits}
    return rows


@pytest.mark.parametrize("lists_a_task", [0, 1, 100])
def test_ties_repeats_and_variables_without_visits(spark, lists_a_task):
    variable = spark.createDataFrame([(1, "10,9"), (1, "10,9"), (2, "9"), (3, "10"), (4, None), (5, "7")], "id long, variants string")
    bridge = spark.createDataFrame([(0, 1), (0, 1), (0, 2), (0, 3), (0, 4), (1, 4), (2, 5), (2, 99)], "subsection_id long, variable_id long")
    got = cover.visit_cover(bridge, variable, lists_a_task)
    assert got.columns == ["subsection_id", "step", "variant_id", "new_variables"]
    assert sorted(map(tuple, got.collect())) == [(0, 1, 9, 2), (0, 2, 10, 1), (2, 1, 7, 1)]
    assert cover.visit_cover(bridge.limit(0), variable).collect() == []


def test_a_release_is_covered_step_by_step(spark, data_dir):
    root = str(data_dir / "sf0.01")
    lists = {r.id: {int(v) for v in r.variants.split(",")} for r in jobs.variable(spark, root).collect() if r.variants}
    members = defaultdict(dict)
    for r in jobs.subsection_variable(spark, root).collect():
        if r.variable_id in lists:
            members[r.subsection_id][r.variable_id] = lists[r.variable_id]
    want = sorted((k, *row) for k, own in members.items() for row in picked(own))
    assert sorted(map(tuple, jobs.visit_cover(spark, root).collect())) == want
