"""What stays the same from one release to the next: variable versions, and numbers that a new release changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VARIABLE_VALUES = (
    "VARIABLE_NAME",
    "LABEL",
    "DEFINITION_EN",
    "DEFINITION_NL",
    "SUBVARIABLE_OF",
    "SECTION_NAME",
    "SUBSECTION_NAME",
    "ALT_SECTION_NAME",
    "ALT_SUBSECTION_NAME",
    "WIKI_HYPERLINK",
)


def variable_history(variables: DataFrame) -> DataFrame:
    """Every version of every variable, with the releases in which it was valid.

    A version is a longest run of successive releases that hold the variable
    with equal values. It ends when a value changes or a release lacks the
    variable. Releases follow each other by name. Of several rows that a release
    has for a variable, the first counts.

    All windows are over one variable, so the rows are shuffled once. The few
    release names travel to the rows, which would else meet in one task for each
    release.
    """
    names = variables.select("RELEASE").distinct()
    # One row for each release, however many variables there are.
    releases = names.select("RELEASE", F.row_number().over(Window.orderBy("RELEASE")).alias("__at"))
    rows = variables.join(F.broadcast(releases), "RELEASE")
    order = Window.partitionBy("VARIABLE_ID").orderBy("__at", "LINE_NO")
    rows = rows.withColumn("__again", F.lag("__at").over(order).eqNullSafe(F.col("__at"))).where("not __again")
    values = F.struct(*VARIABLE_VALUES)
    follows = (F.lag("__at").over(order) == F.col("__at") - 1) & F.lag(values).over(order).eqNullSafe(values)
    rows = rows.withColumn("__starts", ~F.coalesce(follows, F.lit(False)))
    rows = rows.withColumn("version", F.sum(F.col("__starts").cast("int")).over(order).cast("int"))
    last = F.max("RELEASE").over(Window.partitionBy("VARIABLE_ID", "version"))
    rows = rows.withColumn("last_release", last).where("__starts")
    newest = names.agg(F.max("RELEASE").alias("__newest"))
    rows = rows.join(F.broadcast(newest), F.col("last_release") == F.col("__newest"), "left")
    return rows.select(
        "VARIABLE_ID",
        "version",
        F.col("RELEASE").alias("first_release"),
        "last_release",
        F.col("__newest").isNotNull().alias("current"),
        *VARIABLE_VALUES,
    )


def map_numbers(old: DataFrame, new: DataFrame, entity: str, number: str, key: str) -> DataFrame:
    """(entity, old_id, new_id): each row of ``old`` with the lowest ``number`` that ``new`` gives the same ``key``."""
    found = new.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min(number).alias("new_id"))
    rows = old.join(found, F.col(key) == F.col("__key"), "left")
    return rows.select(F.lit(entity).alias("entity"), F.col(number).alias("old_id"), "new_id")
