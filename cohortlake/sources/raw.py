"""Raw release tables: scans, release choice and inventory.

Each raw table holds several full releases side by side, marked by ``RELEASE``,
with ``LINE_NO`` giving a row's position in its release file. Scans select
only the needed columns and filter on ``RELEASE``, so Parquet reads only those
columns and skips row groups (or whole folders, when the table is partitioned
by release) of other releases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions import null_if_token

RAW_TABLES = (
    "cat_agegroup",
    "cat_gender",
    "cat_assessment",
    "cat_variant",
    "cat_variable",
    "cat_enumeration",
    "cat_whatwhen",
    "cat_who",
    "cat_whowhen",
)

# Text columns per raw table; null tokens in them mean null (answer options excepted).
TEXT_COLUMNS = {
    "cat_agegroup": ("LABEL",),
    "cat_gender": ("LABEL",),
    "cat_assessment": ("NAME",),
    "cat_variant": ("NAME", "REMARK"),
    "cat_variable": (
        "VARIABLE_NAME",
        "LABEL",
        "DEFINITION_EN",
        "DEFINITION_NL",
        "SECTION_NAME",
        "SUBSECTION_NAME",
        "ALT_SECTION_NAME",
        "ALT_SUBSECTION_NAME",
        "WIKI_HYPERLINK",
    ),
    "cat_enumeration": (),
    "cat_whatwhen": (),
    "cat_who": (
        "PARTICIPANT_ID",
        "GENDER",
        "DATE_OF_BIRTH",
        "SUBCOHORTDAG3",
        "SUBCOHORTDEEP",
        "SUBCOHORTGWAS",
        "SUBCOHORTUGLI",
    ),
    "cat_whowhen": ("PARTICIPANT_ID",),
}


# Declared column types of each raw input file (the release folder supplies RELEASE).
INPUT_TYPES = {
    "cat_agegroup": {"LINE_NO": "bigint", "AGEGROUP_ID": "bigint", "LABEL": "string"},
    "cat_gender": {"LINE_NO": "bigint", "GENDER_ID": "bigint", "LABEL": "string"},
    "cat_assessment": {"LINE_NO": "bigint", "ASSESSMENT_ID": "bigint", "NAME": "string"},
    "cat_variant": {
        "LINE_NO": "bigint",
        "VARIANT_ID": "bigint",
        "NAME": "string",
        "ASSESSMENT_ID": "bigint",
        "REMARK": "string",
    },
    "cat_variable": {
        "LINE_NO": "bigint",
        "VARIABLE_ID": "bigint",
        "VARIABLE_NAME": "string",
        "LABEL": "string",
        "DEFINITION_EN": "string",
        "DEFINITION_NL": "string",
        "SUBVARIABLE_OF": "bigint",
        "SECTION_NAME": "string",
        "SUBSECTION_NAME": "string",
        "ALT_SECTION_NAME": "string",
        "ALT_SUBSECTION_NAME": "string",
        "WIKI_HYPERLINK": "string",
    },
    "cat_enumeration": {
        "LINE_NO": "bigint",
        "VARIABLE_ID": "bigint",
        "ENUMERATION_CODE": "bigint",
        "ENUMERATION_NL": "string",
        "ENUMERATION_EN": "string",
    },
    "cat_whatwhen": {"LINE_NO": "bigint", "VARIABLE_ID": "bigint", "VARIANT_ID": "bigint"},
    "cat_who": {
        "LINE_NO": "bigint",
        "PARTICIPANT_ID": "string",
        "GENDER": "string",
        "AGE_GROUP_AT1A": "bigint",
        "AGE_GROUP_AT2A": "bigint",
        "AGE_GROUP_AT3A": "bigint",
        "DATE_OF_BIRTH": "string",
        "SUBCOHORTDAG3": "string",
        "SUBCOHORTDEEP": "string",
        "SUBCOHORTGWAS": "string",
        "SUBCOHORTUGLI": "string",
    },
    "cat_whowhen": {"LINE_NO": "bigint", "PARTICIPANT_ID": "string", "VARIANT_ID": "bigint"},
}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_all(spark: SparkSession, root: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Every release of a raw table as a file stream, ``files_per_batch`` files per micro-batch.

    A table stored as a folder of files streams that folder; a table stored
    as one file streams its folder with a file-name filter.
    """
    path = table_path(root, table)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def read_all(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every release of a raw table, as stored."""
    return spark.read.parquet(table_path(root, table))


def read_release(
    spark: SparkSession,
    root: str,
    table: str,
    release: str,
    columns: Sequence[str] | None = None,
    normalize: bool = True,
) -> DataFrame:
    """One release of a raw table, with null tokens turned into nulls in its text columns.

    ``columns`` prunes the scan; ``normalize=False`` keeps the text verbatim.
    """
    df = read_all(spark, root, table).where(F.col("RELEASE") == F.lit(release))
    if columns is not None:
        df = df.select(*columns)
    if normalize:
        text = [c for c in TEXT_COLUMNS[table] if c in df.columns]
        if text:
            df = df.withColumns({c: null_if_token(c) for c in text})
    return df


def normalize_tokens(df: DataFrame, table: str) -> DataFrame:
    """Turns null tokens into nulls in the text columns of a raw table."""
    text = [c for c in TEXT_COLUMNS[table] if c in df.columns]
    return df.withColumns({c: null_if_token(c) for c in text}) if text else df


def latest_release(spark: SparkSession, root: str, table: str = "cat_variable") -> DataFrame:
    """One row: the greatest ``RELEASE`` value in code-point text order (not date order)."""
    return read_all(spark, root, table).agg(F.max("RELEASE").alias("release"))


def select_release(
    spark: SparkSession, root: str, pinned: str | None = None, table: str = "cat_variable"
) -> str:
    """The release to build: ``pinned`` when that release exists, else the latest by name.

    Returns the name to the driver (one value from a column-pruned aggregate),
    so that every later scan can filter on it as a literal.
    """
    if pinned is not None:
        found = read_all(spark, root, table).where(F.col("RELEASE") == F.lit(pinned)).limit(1).count()
        if not found:
            raise ValueError(f"release {pinned!r} does not exist")
        return pinned
    row = latest_release(spark, root, table).first()
    if row is None or row["release"] is None:
        raise ValueError("no release found")
    return row["release"]


def release_select_frame(spark: SparkSession, root: str, pinned: str | None = None) -> DataFrame:
    """The chosen release as a one-row DataFrame (column ``release``)."""
    if pinned is None:
        return latest_release(spark, root)
    name = select_release(spark, root, pinned)
    return spark.createDataFrame([(name,)], "release string")


def release_inventory(spark: SparkSession, root: str, recent: int = 5) -> DataFrame:
    """Rows per (release, raw table), with each release's rank by name (1 = latest).

    Counting is a partial aggregate per table, in one scan; the ranking runs
    over the counts, one row per release folder and table.
    """
    counts = None
    for table in RAW_TABLES:
        part = (
            read_all(spark, root, table)
            .groupBy(F.col("RELEASE").alias("release"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("table_name", F.lit(table))
        )
        counts = part if counts is None else counts.unionByName(part)
    rank = F.dense_rank().over(Window.orderBy(F.col("release").desc()))
    ranked = counts.where("release is not null").withColumn("rank", rank.cast("int"))
    return ranked.select("release", "table_name", "row_count", "rank", (F.col("rank") <= recent).alias("recent"))


def previous_release(spark: SparkSession, root: str, release: str, table: str = "cat_variable") -> str | None:
    """The greatest release name before ``release`` in text order, or None."""
    row = read_all(spark, root, table).where(F.col("RELEASE") < F.lit(release)).agg(F.max("RELEASE")).first()
    return row[0]
