"""Short lists of visit types that measure everything in a subsection."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.numbering import materialize
from cohortlake.plans.participation import visit_list


# Distinct visit lists of a subsection that one task may hold.
LISTS_A_TASK = 20_000


def cover_lists(lists: list[tuple[list[int], int]]) -> list[tuple[int, int, int]]:
    """(step, visit, weight newly covered) for weighted lists of visits."""
    votes: Counter = Counter()
    places = defaultdict(list)
    for k, (visits, weight) in enumerate(lists):
        for v in visits:
            votes[v] += weight
            places[v].append(k)
    left, picks = set(range(len(lists))), []
    while left:
        best = min(votes, key=lambda v: (-votes[v], v))
        picks.append((len(picks) + 1, best, votes[best]))
        for k in left.intersection(places[best]):
            left.remove(k)
            for v in lists[k][0]:
                votes[v] -= lists[k][1]
    return picks


def visit_cover(bridge: DataFrame, variable: DataFrame, lists_a_task: int = LISTS_A_TASK) -> DataFrame:
    """(subsection_id, step, variant_id, new_variables): the visit types picked for each subsection, in order.

    Each pick measures the most variables that no earlier pick does; the lowest
    id wins a tie. Variables without visits are left out, and repeated rows
    change nothing.

    Variables of a subsection with equal visits are one row with a weight. While
    any subsection has more than ``lists_a_task`` of these, all take their next
    pick in the same round, by grouped sums. Then each is finished in one step.
    """
    lists = variable.where("variants is not null").select(F.col("id").alias("variable_id"), F.array_sort(visit_list("variants")).alias("visits"))
    placed = bridge.select("subsection_id", "variable_id").distinct().join(lists.distinct(), "variable_id")
    left = materialize(placed.groupBy("subsection_id", "visits").agg(F.count(F.lit(1)).alias("n")), "uncovered")
    rounds: list[DataFrame] = []
    while not left.groupBy("subsection_id").count().where(F.col("count") > lists_a_task).isEmpty():
        votes = left.select("subsection_id", "n", F.explode("visits").alias("variant_id")).groupBy("subsection_id", "variant_id").agg(F.sum("n").alias("votes"))
        best = votes.groupBy("subsection_id").agg(F.min(F.struct((-F.col("votes")).alias("less"), "variant_id")).alias("pick"))
        done = materialize(left.join(best, "subsection_id"), "uncovered")
        rounds.append(done.select("subsection_id", F.lit(len(rounds) + 1).alias("step"), "pick.variant_id", (-F.col("pick.less")).alias("new_variables")).distinct())
        left = done.where(~F.array_contains("visits", F.col("pick.variant_id"))).drop("pick")
    finish = F.udf(lambda lists: cover_lists(lists), "array<struct<step: int, variant_id: bigint, new_variables: bigint>>")
    rest = left.groupBy("subsection_id").agg(F.collect_list(F.struct("visits", "n")).alias("lists"))
    rest = rest.select("subsection_id", F.inline(finish("lists"))).withColumn("step", F.col("step") + len(rounds))
    return reduce(DataFrame.unionByName, rounds, rest)
