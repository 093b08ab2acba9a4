"""Comparison of a new release with the one before it, to keep good data from being replaced by a damaged delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.sources import raw

# The columns that make a record of each raw table; rows that repeat them count once.
RECORD_COLUMNS = {
    "cat_agegroup": ("AGEGROUP_ID",),
    "cat_gender": ("GENDER_ID",),
    "cat_assessment": ("ASSESSMENT_ID",),
    "cat_variant": ("VARIANT_ID",),
    "cat_variable": ("VARIABLE_ID",),
    "cat_enumeration": ("VARIABLE_ID", "ENUMERATION_CODE"),
    "cat_whatwhen": ("VARIABLE_ID", "VARIANT_ID"),
    "cat_who": ("PARTICIPANT_ID",),
    "cat_whowhen": ("PARTICIPANT_ID", "VARIANT_ID"),
}


class ReleaseRefused(RuntimeError):
    """A new release lacks too many records of the one before it."""


def compare_records(rows: DataFrame, columns: tuple[str, ...], new: str, old: str | None) -> DataFrame:
    """One row (old_count, new_count, lost_count, added_count) for the records of two releases in ``rows``.

    A record is a distinct combination of ``columns`` without nulls. Both
    releases are read in one scan and meet in one grouping. Without ``old``
    every record is an added one.
    """
    in_new = F.col("RELEASE") == F.lit(new)
    in_old = F.col("RELEASE") == F.lit(old) if old is not None else F.lit(False)
    records = rows.where(in_new | in_old).dropna(subset=list(columns)).groupBy(*columns)
    records = records.agg(F.bool_or(in_old).alias("__old"), F.bool_or(in_new).alias("__new"))
    return records.agg(
        F.count_if("__old").alias("old_count"),
        F.count_if("__new").alias("new_count"),
        F.count_if(F.col("__old") & ~F.col("__new")).alias("lost_count"),
        F.count_if(F.col("__new") & ~F.col("__old")).alias("added_count"),
    )


def compare_releases(spark: SparkSession, root: str, new: str, old: str | None, max_loss: float) -> DataFrame:
    """(table_name, old_count, new_count, lost_count, added_count, accepted), one row for each raw table.

    A table is accepted when at most ``max_loss`` percent of its old records are gone.
    """
    parts = []
    for table, columns in RECORD_COLUMNS.items():
        rows = raw.normalize_tokens(raw.read_all(spark, root, table).select("RELEASE", *columns), table)
        parts.append(compare_records(rows, columns, new, old).select(F.lit(table).alias("table_name"), "*"))
    found = reduce(DataFrame.unionByName, parts)
    return found.withColumn("accepted", 100 * F.col("lost_count") <= F.lit(max_loss) * F.col("old_count"))
