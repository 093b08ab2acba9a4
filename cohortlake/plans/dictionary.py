"""The data dictionary: the declared schema with how completely each column is filled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.plans.schema import ENTITIES, MULTI_REFERENCES


def _declared(entity: str) -> dict[str, tuple]:
    """Per column: data_type, refers_to, required and is_key."""
    found = {}
    for attribute in ENTITIES[entity].attributes:
        target, kind = attribute.refers_to, "xref" if attribute.refers_to else attribute.type
        if kind == "list":
            target = MULTI_REFERENCES.get((entity, attribute.name))
            kind = "mref" if target else "string"
        found[attribute.name] = (kind, target and target.split(".")[0], attribute.required, attribute.name == ENTITIES[entity].unique)
    return found


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(entity, attribute, data_type, refers_to, required, is_key, null_count, distinct_count) for every column.

    Each table is read once and profiled by one aggregation over all its columns;
    an empty table has its rows too.
    """
    parts = []
    for entity, table in tables.items():
        columns = _declared(entity)
        counts = [F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("values")).alias(c) for c in columns]
        rows = [
            F.struct(F.lit(c).alias("attribute"), *[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(facts, FACTS, strict=True)], F.col(c).alias("counts"))
            for c, facts in columns.items()
        ]
        profile = table.agg(*counts).select(F.lit(entity).alias("entity"), F.explode(F.array(*rows)).alias("row"))
        parts.append(profile.select("entity", "row.*"))
    return reduce(DataFrame.unionByName, parts).select(
        "entity", "attribute", *[n for n, _ in FACTS], F.col("counts.nulls").alias("null_count"), F.col("counts.values").alias("distinct_count")
    )


FACTS = (("data_type", "string"), ("refers_to", "string"), ("required", "boolean"), ("is_key", "boolean"))
