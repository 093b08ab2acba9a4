"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents start in the shard of a hash. In each round the members of a group
look up where most of them are and move there. A shard takes as many arrivals as
it has places free and as other documents leave in the same round, so groups
find together in full shards too; groups larger than a shard fill one shard after
another. A round is two small aggregations and a join, whatever the group
sizes, and rounds go on while fewer and fewer documents want to move. Documents
without links then fill the shards to equal counts.

Only one count for each pair of shards reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.scratch import Scratch
from cohortlake.operators.numbering import dense_number

# Rounds in a row that may pass without fewer documents wanting to move.
PATIENCE = 2
# A shard that takes a smaller part of those who want in is closed to them for a round.
LEAST_TAKEN = 0.05


def _counts(df: DataFrame, key: str, n: int) -> list[int]:
    found = {r[key]: r["count"] for r in df.groupBy(key).count().collect()}
    return [found.get(k, 0) for k in range(n)]


def taken_parts(moves: list[list[int]], room: list[int]) -> list[float]:
    """The part of the arrivals that each shard can take.

    ``moves`` counts the documents that want to go from one shard to another;
    ``room`` is the free places of each, negative where a shard is too full.
    """
    n = len(room)
    asked = [sum(row[k] for row in moves) for k in range(n)]
    taken = [1.0] * n
    # Fewer arrivals in one shard mean fewer departures elsewhere, so parts only fall, towards the largest that fit.
    for _ in range(100):
        left = [sum(m * t for m, t in zip(row, taken, strict=True)) for row in moves]
        taken = [min(t, max(0.0, r + out) / a) if a else 1.0 for t, r, out, a in zip(taken, room, left, asked, strict=True)]
    return taken


def _propagate(linked: DataFrame, quota: list[int], scratch: Scratch) -> DataFrame:
    """Moves the members of each group to the shard where most of them are."""
    n = len(quota)
    open_shards = list(range(n))
    fewest, waited, step = None, 0, 0
    while True:
        # A little over the quota is fine here, as whole groups move when the counts are made equal.
        room = [q + q // 20 - h for q, h in zip(quota, _counts(linked, "shard", n), strict=True)]
        votes = linked.groupBy("group", "shard").count().where(F.col("shard").isin(open_shards))
        # The hash breaks ties between shards, alike for all members of a group.
        best = F.max_by("shard", F.struct("count", F.xxhash64("group", "shard")))
        wanted = linked.join(votes.groupBy("group").agg(best.alias("wanted"), F.max("count").alias("most")), "group", "left")
        here = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("here"))
        wanted = wanted.join(here, ["group", "shard"])
        # The smaller part of a group moves, and small parts leave a closed shard, where the others could not follow.
        leaves = (F.col("here") <= F.col("most")) | (~F.col("shard").isin(open_shards) & (F.col("here") < min(quota) // 10))
        wanted = wanted.withColumn("wanted", F.when(leaves, F.col("wanted")))
        wanted = scratch.write(wanted.withColumn("wanted", F.coalesce("wanted", "shard")).drop("most", "here"), "votes")
        moves = [[0] * n for _ in range(n)]
        for r in wanted.where("wanted != shard").groupBy("shard", "wanted").count().collect():
            moves[r["shard"]][r["wanted"]] = r["count"]
        asked = sum(map(sum, moves))
        waited = 0 if fewest is None or asked < fewest else waited + 1
        fewest = asked if fewest is None else min(asked, fewest)
        if not asked or waited > PATIENCE:
            scratch.remove(wanted)
            return linked
        taken = taken_parts(moves, room)
        sought = [any(row[k] for row in moves) for k in range(n)]
        open_shards = [k for k in range(n) if (taken[k] >= LEAST_TAKEN if sought[k] else room[k] > quota[k] // 50)]
        chance = F.pmod(F.xxhash64("tie", F.lit(step)), F.lit(1 << 20)) / float(1 << 20)
        moved = F.when(chance < F.get(F.array(*map(F.lit, taken)), F.col("wanted")), F.col("wanted")).otherwise(F.col("shard"))
        after = scratch.write(wanted.withColumn("shard", moved).drop("wanted"), "labels")
        scratch.remove(wanted)
        if step:
            scratch.remove(linked)
        linked = after
        step += 1


def assign_shards(docs: DataFrame, group: str, n_shards: int = 16, id_col: str = "doc_id") -> DataFrame:
    """``docs`` plus ``shard`` and ``slot``, its place in the shard, gap-free from 0.

    Shard sizes differ by one row at most. Rows with the same ``group`` are
    linked and share a shard where quotas allow; a null group has no links.
    Repeated rows are rows of their own. Columns of ``docs`` named shard or slot
    are replaced.
    """
    scratch = Scratch(docs.sparkSession)
    kept = docs.drop("shard", "slot")
    start = F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_shards)).cast("int")
    sizes = kept.groupBy(F.col(group).alias("group")).count().where("group is not null and count > 1").withColumnRenamed("count", "members")
    rows = kept.select(F.struct("*").alias("row"), F.col(group).alias("own"), start.alias("shard"), F.xxhash64(id_col).alias("tie"))
    rows = scratch.write(rows.join(sizes, F.col("own") == F.col("group"), "left").drop("own"), "start")
    total = rows.count()
    quota = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    free = rows.where("group is null")
    placed = _propagate(rows.where("group is not null"), quota, scratch).unionByName(free)

    # Free documents come last in each shard, so they are the first to make room, and then small groups.
    order = [F.col("shard"), F.col("group").isNull(), -F.col("members"), F.col("group"), F.col("tie"), F.col("row")[id_col]]
    numbered = dense_number(placed, order, out="number", name="shards")
    held = _counts(placed, "shard", n_shards)
    first = [sum(held[:k]) for k in range(n_shards)]
    over = [max(0, h - q) for h, q in zip(held, quota, strict=True)]
    room = [max(0, q - h) for h, q in zip(held, quota, strict=True)]

    def lookup(values: list[int]):
        return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), F.col("shard"))

    slot = F.col("number") - lookup(first)
    spare = slot - lookup(quota) + lookup([sum(over[:k]) for k in range(n_shards)])
    target, place = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for k in reversed(range(n_shards)):
        before = sum(room[:k])
        fits = spare < before + room[k]
        target = F.when(fits, F.lit(k)).otherwise(target)
        place = F.when(fits, spare - before + held[k]).otherwise(place)
    stays = slot < lookup(quota)
    return numbered.select(
        "row.*",
        F.when(stays, F.col("shard")).otherwise(target).alias("shard"),
        F.when(stays, slot).otherwise(place).alias("slot"),
    )
