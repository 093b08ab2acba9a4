"""Transitive closure of a parent-pointer relation by semi-naive iteration.

Each round joins only the pairs found in the previous round (the frontier)
with the edges, keeps the pairs not seen before, and stops when a round finds
nothing new. The first round a pair appears in is its shortest distance.
Cycles end because the set of pairs is finite.

The round loop runs on the Spark driver but only reads one count per round;
every round's new pairs are written once to the shared checkpoint folder, so
lineage stays one round deep and a lost executor recomputes one round at most.
The pairs found so far are the union of the written rounds; nothing is
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.numbering import materialize


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transitive_closure(
    edges: DataFrame,
    child: str,
    parent: str,
    out_child: str = "variable_id",
    out_ancestor: str = "ancestor_id",
    out_depth: str = "depth",
    max_rounds: int | None = None,
) -> DataFrame:
    """Every (child, ancestor, depth) reachable along one or more edges, with the fewest edges as depth.

    ``edges`` holds (child, parent) pairs; nulls are dropped and repeats
    collapse. ``max_rounds`` only guards against runaway input: reaching it
    raises instead of returning a partial closure.
    """
    step = (
        edges.select(F.col(child).alias("__from"), F.col(parent).alias("__to"))
        .where(F.col("__from").isNotNull() & F.col("__to").isNotNull())
        .distinct()
    )
    step = materialize(step, "closure-edges")
    frontier = materialize(
        step.select(
            F.col("__from").alias(out_child), F.col("__to").alias(out_ancestor), F.lit(1).alias(out_depth)
        ),
        "closure-round",
    )
    rounds = [frontier]
    depth = 1
    while True:
        if frontier.isEmpty():
            break
        if max_rounds is not None and depth >= max_rounds:
            raise RuntimeError(f"closure did not converge within {max_rounds} rounds")
        depth += 1
        extended = (
            frontier.join(step, F.col(out_ancestor) == F.col("__from"), "inner")
            .select(F.col(out_child), F.col("__to").alias(out_ancestor))
            .distinct()
        )
        new = extended.join(_union(rounds), [out_child, out_ancestor], "left_anti").withColumn(
            out_depth, F.lit(depth)
        )
        frontier = materialize(new, "closure-round")
        rounds.append(frontier)
    return _union(rounds).select(out_child, out_ancestor, F.col(out_depth).cast("int").alias(out_depth))
