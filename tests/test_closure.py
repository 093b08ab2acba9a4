"""Transitive closure against a brute-force breadth-first search on small graphs."""

from __future__ import annotations

from collections import deque

from cohortlake.operators.closure import transitive_closure


def brute_force(edges):
    parents = {}
    for child, parent in set(edges):
        if child is None or parent is None:
            continue
        parents.setdefault(child, set()).add(parent)
    out = {}
    for start in parents:
        seen = {}
        queue = deque((p, 1) for p in parents[start])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            for p in parents.get(node, ()):
                queue.append((p, depth + 1))
        for node, depth in seen.items():
            out[(start, node)] = depth
    return out


def run(spark, edges):
    df = spark.createDataFrame(edges, "id long, parent long")
    rows = transitive_closure(df, "id", "parent").collect()
    return {(r["variable_id"], r["ancestor_id"]): r["depth"] for r in rows}


def test_chains_branches_and_missing_parents(spark):
    # 5 -> 4 -> 3 -> 1, 6 -> 3, 7 -> 99 (99 is not a child anywhere), repeats and nulls
    edges = [(5, 4), (4, 3), (3, 1), (6, 3), (7, 99), (5, 4), (8, None), (None, 1), (9, 5), (9, 6)]
    got = run(spark, edges)
    assert got == brute_force(edges)
    assert got[(9, 1)] == 3


def test_cycles_terminate(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 5)]
    got = run(spark, edges)
    assert got == brute_force(edges)
    assert got[(1, 1)] == 3 and got[(5, 5)] == 1


def test_no_edges(spark):
    assert run(spark, [(1, None)]) == {}
