"""The fault-free part of a faulty release.

Rows that break the declared schema are set aside, and so is every row that
refers to one, directly or through others. Tables are settled in the order of
their references, so that each waits only for tables that are done. Where a table
refers to itself, removals are followed step by step, and each step looks only
at rows that refer to what the step before removed. Sound rows that refer to each
other in a circle therefore stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.numbering import materialize
from cohortlake.plans.participation import visit_list
from cohortlake.plans.schema import ENTITIES, MULTI_REFERENCES
from cohortlake.plans.validation import declared_fault, joined_keys

CAUSE = "_cause"
OWN, REFERENCE = "own", "reference"


def references(entity: str) -> list[tuple[str, str, str, bool]]:
    """(column, target table, target key, whether the column is a list) for each reference of a table."""
    found = [(a.name, *a.refers_to.split("."), False) for a in ENTITIES[entity].references]
    return found + [(column, *target.split("."), True) for (name, column), target in MULTI_REFERENCES.items() if name == entity]


def settling_order() -> list[str]:
    """The tables, each after all others that it refers to."""
    order: list[str] = []
    while len(order) < len(ENTITIES):
        ready = [e for e in ENTITIES if e not in order and all(t in order or t == e for _, t, _, _ in references(e))]
        if not ready:
            raise ValueError("tables refer to each other in a circle")
        order += ready
    return order


def _own_faults(table: DataFrame, entity: str) -> DataFrame:
    """``table`` with the cause 'own' on rows that break a declaration or share their key."""
    fault, key = declared_fault(entity), ENTITIES[entity].unique
    if key is None:
        return table.withColumn(CAUSE, F.when(fault, OWN))
    repeated = table.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = table.join(repeated, F.col(key) == F.col("_repeated"), "left")
    return rows.withColumn(CAUSE, F.when(fault | F.col("_repeated").isNotNull(), OWN)).drop("_repeated", "_n")


def _sound_keys(settled: DataFrame, key: str) -> DataFrame:
    return joined_keys(settled.where(F.col(CAUSE).isNull()).select(F.col(key).alias("_target")))


def _follow(rows: DataFrame, column: str, key: str, removed: DataFrame) -> DataFrame:
    """(_row, _key) of all rows to remove: ``removed``, and those that refer to a removed row, step by step."""
    sound = rows.where(F.col(CAUSE).isNull()).select("_row", F.col(key).alias("_key"), F.col(column).alias("_target"))
    missing = sound.where("_target is not null").join(sound.select(F.col("_key").alias("_target")), "_target", "left_anti")
    step = materialize(removed.unionByName(missing.select("_row", "_key")).distinct(), "removed-rows")
    done = step
    while not step.isEmpty():
        next_rows = sound.join(step.select(F.col("_key").alias("_target")), "_target", "left_semi").join(done, "_row", "left_anti")
        step = materialize(next_rows.select("_row", "_key"), "removed-rows")
        done = done.unionByName(step)
    return done


def _settle(entity: str, table: DataFrame, settled: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """``table`` with a cause on every row to set aside."""
    rows, inner = _own_faults(table, entity), []
    for column, target, key, many in references(entity):
        if many or target == entity:
            inner.append((column, target, key, many))
            continue
        rows = rows.join(_sound_keys(settled[target], key), F.col(column) == F.col("_target"), "left")
        lost = F.col(CAUSE).isNull() & F.col(column).isNotNull() & F.col("_target").isNull()
        rows = rows.withColumn(CAUSE, F.when(lost, REFERENCE).otherwise(F.col(CAUSE))).drop("_target")
    if not inner:
        return materialize(rows, entity, folder)
    # The numbers are fixed once written.
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), entity, folder)
    own_key = F.col(ENTITIES[entity].first).alias("_key")
    removed = rows.limit(0).select("_row", own_key)
    for column, target, key, many in sorted(inner, key=lambda r: r[1] == entity):
        if many:
            listed = rows.where(F.col(CAUSE).isNull()).select("_row", own_key, F.explode(visit_list(column)).alias("_target"))
            removed = removed.unionByName(listed.join(_sound_keys(settled[target], key), "_target", "left_anti").select("_row", "_key").distinct())
        else:
            removed = _follow(rows, column, key, removed)
    lost = removed.select("_row").distinct().withColumn("_lost", F.lit(True))
    rows = rows.join(lost, "_row", "left").withColumn(CAUSE, F.when(F.col("_lost"), REFERENCE).otherwise(F.col(CAUSE)))
    return materialize(rows.drop("_row", "_lost"), entity, folder)


def settle_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Each table with ``_cause``: 'own' or 'reference' on rows to set aside, null on those that may be published.

    The tables are written under ``folder``. A row has the cause 'own' when a value
    does not fit its declared type, a required value is null, or another row has
    its key; 'reference' when only its references are at fault.
    """
    settled: dict[str, DataFrame] = {}
    for entity in settling_order():
        settled[entity] = _settle(entity, tables[entity], settled, folder)
    return settled


def sound_part(settled: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without the rows set aside."""
    return {name: table.where(F.col(CAUSE).isNull()).drop(CAUSE) for name, table in settled.items()}


def rows_aside(settled: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows set aside, with their cause."""
    return {name: table.where(F.col(CAUSE).isNotNull()) for name, table in settled.items()}
