"""Gap-free row numbering over a total order, distributed.

A window ``row_number()`` without ``partitionBy`` moves every row into one
task, and ``monotonically_increasing_id`` alone leaves gaps. Instead:

1. sort globally (range partitioning plus a local sort, both chosen by Spark);
2. tag each row with ``monotonically_increasing_id``, whose upper bits are the
   partition index and lower 33 bits the row's position inside the partition;
3. write the tagged rows once to the shared checkpoint folder, so every later
   read sees the same tags even if executors are lost and work is redone;
4. count rows per partition (a map-side partial count) and turn the counts into
   starting offsets on the Spark driver; there is one count per sort
   partition, so this list is bounded by the shuffle-partition setting, not by
   the data;
5. add the offset to each row's position; the offsets travel as one literal
   array, so later readers of the numbered table run no extra join.

The order columns must identify each row, so that the numbering is fully
determined by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.session import scratch_path

_POSITION_BITS = 33
_TAG = "__row_tag"
_PART = "__row_part"


def materialize(df: DataFrame, name: str = "table", folder: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet under ``folder`` (default: the shared checkpoint folder) and reads it back.

    This cuts the lineage: later jobs read the written files instead of
    recomputing (and possibly re-deciding) the plan that produced them.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}" if folder else scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dense_number(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "id",
    name: str = "numbered",
    folder: str | None = None,
) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... in ascending ``order`` (nulls first), with no gaps.

    Returns all input columns plus ``out``; the result is backed by a written
    table (under ``folder`` when given), so it can be reused by several
    outputs with identical numbers.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = df.orderBy(*[c.asc_nulls_first() for c in order_cols]).withColumn(
        _TAG, F.monotonically_increasing_id()
    )
    frozen = materialize(tagged, name, folder)
    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    # One row per sort partition, as Spark's own zipWithIndex does: the list is
    # bounded by the partition count, not by the data.
    sizes = {r[_PART]: r["n"] for r in frozen.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return frozen.drop(_TAG).withColumn(out, F.lit(None).cast("bigint"))
    offsets, total = [], 0
    for p in range(max(sizes) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    start = F.get(F.lit(offsets).cast("array<bigint>"), part.cast("int"))
    position = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return frozen.withColumn(out, start + position).drop(_TAG)


def number_in_blocks(
    df: DataFrame, blocks: Sequence[str], row: str, out: str = "id", name: str = "numbered", folder: str | None = None
) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... through all ``blocks`` in ascending order, for rows that are in order already.

    ``row`` counts the rows of a block without gaps, from any start, as
    ``monotonically_increasing_id`` does for a file block that one task reads.
    Rows are written once and never sorted or moved: the blocks' row counts,
    one for each input split, give the number that each block starts with.
    """
    frozen = materialize(df, name, folder)
    sizes = frozen.groupBy(*blocks).agg(F.min(row).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(sizes.select(*blocks, (before - F.col("__first")).alias("__shift")), f"{name}-starts", folder)
    return frozen.join(starts, list(blocks)).withColumn(out, F.col(row) + F.col("__shift")).drop("__shift")
