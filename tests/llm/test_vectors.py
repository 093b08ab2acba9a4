"""Near-duplicate vectors against all pairwise cosines, on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string, node string, component_id string"
RANDOM = np.random.default_rng(3)


def around(middle: np.ndarray, spread: float, n: int) -> list:
    return [(middle + spread * RANDOM.standard_normal(len(middle))).tolist() for _ in range(n)]


def made_up() -> list[tuple]:
    """Lone vectors, tight and loose groups, a chain, copies, scaled copies and unusable rows."""
    found = around(np.zeros(16), 1.0, 60)
    one, two, three = (RANDOM.standard_normal(16) for _ in range(3))
    found += around(one, 0.05, 70) + around(two, 0.22, 50)
    turn = np.linalg.qr(np.stack([two, three], axis=1))[0].T
    found += [(math.cos(a) * turn[0] + math.sin(a) * turn[1]).tolist() for a in np.arange(0, 2, 0.15)]
    found += [found[0]] * 9 + [(3 * np.array(found[1])).tolist(), [1e-30 * x for x in found[2]]]
    found += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0] * 3, [1.0] * 3 + [0.0]]
    rows = list(enumerate(found)) + [(3, found[3]), (3, found[4]), (None, found[5]), (None, None)]
    return [(i, v, "x", "x", "x") for i, v in rows]


def brute_force(rows: list[tuple], similarity: float) -> list[tuple]:
    def usable(i, v):
        return i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)

    units = [np.array(v, dtype=np.float32).astype(float) if usable(i, v) else None for i, v in rows]
    units = [None if u is None else u / np.linalg.norm(u) for u in units]
    linked = [
        [k for k, w in enumerate(units) if k != n and u is not None and w is not None and len(u) == len(w) and u @ w >= similarity]
        for n, u in enumerate(units)
    ]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([least[n], *(least[k] for k in linked[n])]) if linked[n] else least[n] for n in range(len(rows))]
    return sorted(((i, len(k), c) for (i, _), k, c in zip(rows, linked, least, strict=True)), key=repr)


@pytest.mark.parametrize("block", [7, 2048])
def test_links_and_components_match_all_pairs(spark, block):
    rows = made_up()
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), recall=0.9999, block=block)
    assert got.columns == ["vec_id", "n_links", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force([r[:2] for r in rows], 0.95)


def test_empty_and_all_unusable_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vectors.near_duplicate_vectors(none).collect() == []
    odd = none.unionByName(spark.createDataFrame([(1, None, "", "", ""), (2, [0.0], "", "", "")], SCHEMA))
    assert sorted(map(tuple, vectors.near_duplicate_vectors(odd).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_pairs_of_the_wanted_cosine_share_a_key_as_often_as_promised():
    one = RANDOM.standard_normal((4000, 32))
    side = RANDOM.standard_normal((4000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + math.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    bits, tables = vectors.table_sizes(100_000, 0.95, 0.98)
    import pyarrow as pa

    a, b = (vectors.sign_keys(pa.array(v.tolist()), bits, tables) for v in (one, other))
    assert (a == b).any(axis=1).mean() > 0.96
