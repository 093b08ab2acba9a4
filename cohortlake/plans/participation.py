"""How many participants came to visits, alone or together, as counts without participant numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.numbering import materialize
from cohortlake.operators.visit_sets import count_matches

# 2**14 registers estimate distinct participants within about 0.8%; 5% is over six standard errors.
SKETCH_BITS = 14


def visit_list(variants: str | Column) -> Column:
    """The ids of a comma-joined ``variants`` list; an empty array without visits."""
    variants = F.col(variants) if isinstance(variants, str) else variants
    return F.coalesce(F.split(F.nullif(variants, F.lit("")), ","), F.array()).cast("array<bigint>")


def variable_participants(variable: DataFrame, sets: DataFrame) -> DataFrame:
    """(variable_id, participant_count): participants who came to any visit at which a variable was measured.

    Variables with equal visit lists are counted once.
    """
    ids = variable.select(F.col("id").alias("variable_id"), "variants").distinct()
    lists = ids.select("variants").where("variants is not null").distinct()
    counts = count_matches(sets, lists.select("variants", F.array(visit_list("variants")).alias("lists")), "variants")
    found = ids.join(counts, "variants", "left")
    return found.select("variable_id", F.coalesce("some", F.lit(0)).alias("participant_count"))


def complete_participants(variable: DataFrame, sets: DataFrame) -> DataFrame:
    """(variable_id, part_count, complete_count, partial_count) for every variable that has subvariables.

    A participant has a part when they came to a visit that measures it. Parts
    with equal visit lists are alike, so only distinct lists are compared.
    """
    known = variable.select(F.col("id").alias("__known")).distinct()
    parts = variable.where("subvariable_of is not null").select(F.col("subvariable_of").alias("variable_id"), "id", "variants").distinct()
    parts = parts.join(known, F.col("variable_id") == F.col("__known"), "left_semi")
    wanted = parts.groupBy("variable_id").agg(F.count(F.lit(1)).alias("part_count"), F.collect_set(visit_list("variants")).alias("lists"))
    counts = count_matches(sets, wanted, "variable_id")
    zero = F.lit(0)
    return wanted.join(counts, "variable_id", "left").select(
        "variable_id",
        "part_count",
        F.coalesce("every", zero).alias("complete_count"),
        (F.coalesce("some", zero) - F.coalesce("every", zero)).alias("partial_count"),
    )


def participation_flow(sets: DataFrame, variant: DataFrame) -> DataFrame:
    """(assessment_id, joined, continued, returned, paused, dropped_out) for each round that anyone took part in.

    Visit sets are reduced to sets of rounds, of which there are few; each is then
    placed in every round from its first on.
    """
    rounds = variant.where("assessment_id is not null").select(F.col("id").alias("__visit"), "assessment_id").distinct()
    seen = sets.select("visits", "participants", F.explode("visits").alias("__visit")).join(rounds, "__visit")
    seen = seen.groupBy("visits", "participants").agg(F.array_sort(F.collect_set("assessment_id")).alias("own"))
    seen = materialize(seen.groupBy("own").agg(F.sum("participants").alias("n")), "round-sets")
    # There are as many rounds as the lookup has, a handful.
    every = F.lit(sorted(r[0] for r in seen.select(F.explode("own")).distinct().collect())).cast("array<bigint>")
    placed = seen.select("own", "n", F.posexplode(every).alias("at", "assessment_id"))
    came = F.array_contains("own", F.col("assessment_id"))
    first, last = F.array_min("own"), F.array_max("own")
    before = F.coalesce(F.array_contains("own", F.get(every, F.col("at") - 1)), F.lit(False))
    state = (
        F.when(F.col("assessment_id") < first, F.lit(None))
        .when(F.col("assessment_id") == first, "joined")
        .when(came, F.when(before, "continued").otherwise("returned"))
        .otherwise(F.when(F.col("assessment_id") < last, "paused").otherwise("dropped_out"))
    )
    states = ("joined", "continued", "returned", "paused", "dropped_out")
    counts = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n"))), F.lit(0)).alias(s) for s in states]
    return placed.withColumn("state", state).groupBy("assessment_id").agg(*counts)


def visit_sketches(who_when: DataFrame) -> DataFrame:
    """(variant_id, sketch): a summary of fixed size of the participants of each visit type."""
    return who_when.groupBy("variant_id").agg(F.hll_sketch_agg("ll_nr", SKETCH_BITS).alias("sketch"))


def subsection_reach(sub_section: DataFrame, bridge: DataFrame, variable: DataFrame, sketches: DataFrame) -> DataFrame:
    """(subsection_id, visit_count, approx_participants) from stored sketches, without reading a participant link.

    Sketches of a subsection's visits are merged, so a participant who came to
    several of them counts once.
    """
    visits = variable.select(F.col("id").alias("variable_id"), F.explode(visit_list("variants")).alias("variant_id")).distinct()
    placed = bridge.select("subsection_id", "variable_id").join(visits, "variable_id").select("subsection_id", "variant_id").distinct()
    merged = placed.join(sketches, "variant_id", "left").groupBy("subsection_id").agg(
        F.count(F.lit(1)).alias("visit_count"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people")
    )
    every = sub_section.select(F.col("id").alias("subsection_id")).join(merged, "subsection_id", "left")
    return every.select(
        "subsection_id",
        F.coalesce("visit_count", F.lit(0)).alias("visit_count"),
        F.coalesce(F.col("people"), F.lit(0)).cast("double").alias("approx_participants"),
    )
