"""Connected components of a link table, by alternating star contractions.

Each round rewires every link towards the smallest neighbour seen so far:
first the links to larger neighbours, then those to smaller ones. The links
end as one star per component. A round is two grouped minima and two joins, so
it needs no node's neighbours in one place, and the number of rounds grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    """A digest of the link set, equal when a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _towards_smallest_of_lower(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return links.join(smallest, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()


def _towards_smallest_of_higher(links: DataFrame) -> DataFrame:
    """Links each node, with its smaller neighbours, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    siblings = links.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return siblings.unionByName(smallest).distinct().withColumnRenamed("least", "low")


def connected_components(links: DataFrame, one: str, other: str, scratch: Scratch) -> DataFrame:
    """(node, component) for every node that has a link to another; ``component`` is its smallest node.

    ``one`` and ``other`` are columns of the same ordered type. Null ends,
    links to oneself and repeated links are ignored; no links give no rows.
    """
    ends = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    now = scratch.write(ends.where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("high") != F.col("low"))).distinct(), "links")
    state = _state(now)
    while state[0]:
        half = scratch.write(_towards_smallest_of_lower(now), "links")
        after = scratch.write(_towards_smallest_of_higher(half), "links")
        scratch.remove(now)
        scratch.remove(half)
        before, state, now = state, _state(after), after
        if state == before:
            break
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
