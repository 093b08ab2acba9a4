"""Declared-schema checks over the built tables.

Every check returns violation rows ``(entity, attribute, rule, key, value)``,
all text, so the checks union into one report. Publishing is allowed only
when the report is empty.

Each check reads a table once: per-row checks build an array of candidate
violations for all checked columns of the row and explode only the failing
ones, so a table with many checked columns is still a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import is_bool_text, is_int32_text
from cohortlake.plans.schema import ENTITIES, MULTI_REFERENCES, Entity

VIOLATION_COLUMNS = ("entity", "attribute", "rule", "key", "value")
VIOLATION_SCHEMA = "entity string, attribute string, rule string, key string, value string"

# Larger key tables are joined by sorting.
MANY_KEYS = 200_000

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def _per_row(df: DataFrame, entity: str, rule: str, candidates: list[tuple[str, Column, Column]]) -> DataFrame:
    """Explodes the failing candidates of each row into violation rows.

    ``candidates`` holds ``(attribute, failed, value)``; ``failed`` is a
    boolean column and ``value`` the text to report.
    """
    key = _text(ENTITIES[entity].first)
    items = F.array(
        *[
            F.when(failed, F.struct(F.lit(attr).alias("attribute"), value.alias("value")))
            for attr, failed, value in candidates
        ]
    )
    failing = F.filter(items, lambda x: x.isNotNull())
    exploded = df.select(key.alias("key"), F.explode(failing).alias("v"))
    return exploded.select(
        F.lit(entity).alias("entity"),
        F.col("v.attribute").alias("attribute"),
        F.lit(rule).alias("rule"),
        F.col("key"),
        F.col("v.value").alias("value"),
    )


def _empty(df_source: DataFrame) -> DataFrame:
    return df_source.sparkSession.createDataFrame([], VIOLATION_SCHEMA)


def _union(parts: list[DataFrame], fallback: DataFrame) -> DataFrame:
    if not parts:
        return _empty(fallback)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _misfit(entity: Entity) -> list[tuple[str, Column, Column]]:
    """(attribute, failed, value) for each column of a checked type."""
    found = []
    for type_name, fits in (("int", is_int32_text), ("bool", is_bool_text)):
        for col in entity.of_type(type_name):
            text = _text(col)
            found.append((col, text.isNotNull() & ~fits(text), text))
    return found


def declared_fault(name: str) -> Column:
    """Whether a row of a table holds a value that does not fit its type, or a null where one is required."""
    entity = ENTITIES[name]
    failed = [failed for _, failed, _ in _misfit(entity)] + [F.col(c).isNull() for c in entity.required]
    return reduce(Column.__or__, failed, F.lit(False))


def conform_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values that do not fit their declared type: ints outside 32 bits or not plain digits, non-bool flags."""
    parts = []
    for name, entity in ENTITIES.items():
        candidates = _misfit(entity)
        if candidates:
            parts.append(_per_row(tables[name], name, "type", candidates))
    return _union(parts, next(iter(tables.values())))


def check_required(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in required attributes; the value is always null."""
    parts = []
    for name, entity in ENTITIES.items():
        cols = entity.required
        if not cols:
            continue
        none = F.lit(None).cast("string")
        parts.append(_per_row(tables[name], name, "required", [(c, F.col(c).isNull(), none) for c in cols]))
    return _union(parts, next(iter(tables.values())))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with the number of rows as the value.

    The keys of all tables are stacked and counted in one grouped aggregation
    (one shuffle, with map-side partial counts, so a repeated key is reduced
    before the shuffle); nulls are skipped. Integer keys are grouped as
    64-bit numbers and only the reported duplicates are written as text.
    """
    unique = [(name, entity.unique) for name, entity in ENTITIES.items() if entity.unique is not None]
    integral = all(tables[n].schema[k].dataType.simpleString() in _INTEGRAL for n, k in unique)
    keys = [
        tables[name]
        .where(F.col(key).isNotNull())
        .select(
            F.lit(name).alias("entity"),
            F.lit(key).alias("attribute"),
            (F.col(key).cast("bigint") if integral else _text(key)).alias("key"),
        )
        for name, key in unique
    ]
    counts = (
        _union(keys, next(iter(tables.values())))
        .groupBy("entity", "attribute", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return counts.select(
        "entity", "attribute", F.lit("unique").alias("rule"), _text("key").alias("key"), _text("n").alias("value")
    )


def joined_keys(keys: DataFrame) -> DataFrame:
    """``keys`` for a join, kept from being sent to every task when there are many.

    Files hold numbers in far less space than memory does, so by their size Spark
    takes a large key table for a small one and gathers it on its driver.
    """
    return keys.hint("merge") if keys.count() > MANY_KEYS else keys


def _target_keys(tables: Mapping[str, DataFrame], ref: str) -> DataFrame:
    table, column = ref.split(".")
    return joined_keys(tables[table].select(F.col(column).alias("__target")).where(F.col("__target").isNotNull()).distinct())


def dense_key_ranges(tables: Mapping[str, DataFrame], refs: list[str]) -> dict[str, tuple[int, int] | None]:
    """Per ``table.column`` in ``refs``: (low, high) when its non-null values are exactly low..high,
    each once; else None.

    The keys of all integral targets are stacked and summarised in one
    aggregation (min, max, count, distinct count), one row per target.
    Gap-free numbered keys such as ``ll_nr`` pass, which lets a reference
    check test a range instead of joining the referring table.
    """
    out: dict[str, tuple[int, int] | None] = {ref: None for ref in refs}
    stacked = []
    for ref in refs:
        table, column = ref.split(".")
        df = tables[table]
        if df.schema[column].dataType.simpleString() in _INTEGRAL:
            stacked.append(df.select(F.lit(ref).alias("__target"), F.col(column).cast("bigint").alias("__key")))
    if not stacked:
        return out
    union = stacked[0]
    for part in stacked[1:]:
        union = union.unionByName(part)
    rows = (
        union.groupBy("__target")
        .agg(F.min("__key"), F.max("__key"), F.count("__key"), F.count_distinct("__key"))
        .collect()
    )
    for ref, low, high, n, distinct in rows:
        if n and n == distinct and high - low + 1 == n:
            out[ref] = (int(low), int(high))
    return out


def dense_key_range(df: DataFrame, column: str) -> tuple[int, int] | None:
    """``dense_key_ranges`` for a single column of one table."""
    return dense_key_ranges({"t": df}, [f"t.{column}"])[f"t.{column}"]


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null references whose target key does not exist.

    A target whose keys form one gap-free range is checked with a range
    filter, so the referring table (for ``who_when`` the largest) is not
    shuffled. Other targets are reduced to their distinct keys and
    anti-joined; Spark broadcasts the small ones and sort-merge joins the
    large ones.
    """
    targets = sorted({a.refers_to for e in ENTITIES.values() for a in e.references})
    ranges = dense_key_ranges(tables, targets)
    parts = []
    for name, entity in ENTITIES.items():
        for attr in entity.references:
            df = tables[name]
            refs = df.select(_text(entity.first).alias("key"), F.col(attr.name).alias("__ref")).where(
                F.col("__ref").isNotNull()
            )
            dense = ranges[attr.refers_to]
            if dense is not None and df.schema[attr.name].dataType.simpleString() in _INTEGRAL:
                missing = refs.where(~F.col("__ref").between(dense[0], dense[1]))
            else:
                missing = refs.join(_target_keys(tables, attr.refers_to), F.col("__ref") == F.col("__target"), "left_anti")
            parts.append(
                missing.select(
                    F.lit(name).alias("entity"),
                    F.lit(attr.name).alias("attribute"),
                    F.lit("reference").alias("rule"),
                    F.col("key"),
                    _text("__ref").alias("value"),
                )
            )
    return _union(parts, next(iter(tables.values())))


def expand_multi_reference(variable: DataFrame, variant: DataFrame) -> DataFrame:
    """(variable_id, variant_id, found): one link per element of each variable row's ``variants`` list."""
    elements = variable.select(
        F.col("id").alias("variable_id"),
        F.explode(F.split(F.nullif(F.col("variants"), F.lit("")), ",")).alias("__element"),
    ).select("variable_id", F.col("__element").cast("bigint").alias("variant_id"))
    targets = variant.select(F.col("id").alias("__target")).where(F.col("__target").isNotNull()).distinct()
    linked = elements.join(targets, F.col("variant_id") == F.col("__target"), "left")
    return linked.select("variable_id", "variant_id", F.col("__target").isNotNull().alias("found"))


def multi_reference_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for (entity, attribute), ref in MULTI_REFERENCES.items():
        target_table = ref.split(".")[0]
        links = expand_multi_reference(tables[entity], tables[target_table])
        parts.append(
            links.where(~F.col("found")).select(
                F.lit(entity).alias("entity"),
                F.lit(attribute).alias("attribute"),
                F.lit("mref").alias("rule"),
                _text("variable_id").alias("key"),
                _text("variant_id").alias("value"),
            )
        )
    return _union(parts, next(iter(tables.values())))


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared-schema violation of the tables; empty means the tables may be published."""
    return (
        conform_types(tables)
        .unionByName(check_required(tables))
        .unionByName(check_unique(tables))
        .unionByName(check_references(tables))
        .unionByName(multi_reference_violations(tables))
    )
