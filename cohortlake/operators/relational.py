"""Generic relational operators: role stacking, first-by-order, id lists, lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_roles(
    df: DataFrame,
    roles: Sequence[Mapping[str, str | Column]],
    keep: Sequence[str] = (),
    role_col: str = "role",
) -> DataFrame:
    """One output row per (input row, role), in a single scan.

    Each role maps output column names to the input column holding that value
    in this role; role numbers follow the list order (0 is the primary role).
    ``keep`` columns are copied unchanged into every output row.
    """
    names = list(roles[0].keys())
    structs = []
    for number, mapping in enumerate(roles):
        if list(mapping.keys()) != names:
            raise ValueError("every role must map the same output columns")
        fields = [F.lit(number).alias(role_col)]
        fields += [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
        structs.append(F.struct(*fields))
    stacked = df.select(*keep, F.explode(F.array(*structs)).alias("__role"))
    return stacked.select(*keep, "__role.*")


def first_by_order(
    df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], out: str | None = None
) -> DataFrame:
    """Per key, the ``value`` of the row that comes first in ``order``, even if that value is null.

    ``min_by`` is a partial aggregate, so a hot key is reduced map-side before the shuffle.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.min_by(F.col(value), ordering).alias(out or value))


def distinct_id_lists(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the distinct non-null values written in decimal, sorted as text and comma-joined.

    Pairs are de-duplicated first (partially, map-side), so a list holds at
    most one entry per distinct value of the referenced dimension.
    """
    pairs = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(F.col(value).cast("string"))), ",").alias(out)
    )


def lookup(
    df: DataFrame, dim: DataFrame, on: str, dim_key: str, dim_value: str, out: str
) -> DataFrame:
    """Left join that replaces nothing: adds ``out`` = dim_value of the dim row whose dim_key equals ``on``.

    The dimension must have one row per key. Its columns are renamed before the
    join so that equal names on the two sides never collide. Spark picks a
    broadcast join at run time when the dimension turns out to be small.
    """
    right = dim.select(F.col(dim_key).alias("__lk"), F.col(dim_value).alias(out))
    return df.join(right, F.col(on) == F.col("__lk"), "left").drop("__lk")
