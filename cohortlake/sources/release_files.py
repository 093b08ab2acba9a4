"""One release as comma-separated files: ``<table>.csv``, a file or a folder of files, for each raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions import null_if_token
from cohortlake.operators.numbering import number_in_blocks
from cohortlake.sources import delimited
from cohortlake.sources.raw import INPUT_TYPES, RAW_TABLES

# Tables without free text: no field holds a line break, so several tasks can read one file.
ONE_LINE_ROWS = ("cat_whatwhen", "cat_who", "cat_whowhen")


def read_release_files(spark: SparkSession, folder: str, scratch: str, rejects: str | None = None) -> dict[str, DataFrame]:
    """The raw tables of the release in ``folder``, with ``LINE_NO`` giving the file position.

    Files count in order of their names. A line with more fields than its
    header raises ``BadLinesError``; with ``rejects``, such lines are skipped
    and written there, with their file, one folder per table. The parsed
    lines are kept under ``scratch``.
    """
    tables = {}
    for table in RAW_TABLES:
        types = {c: t for c, t in INPUT_TYPES[table].items() if c != "LINE_NO"}
        path = f"{folder.rstrip('/')}/{table}.csv"
        lines = delimited.parse_lines(spark, path, types, multiline=table not in ONE_LINE_ROWS)
        *blocks, row = delimited.POSITION
        lines = number_in_blocks(lines, blocks, row, "LINE_NO", table, scratch)
        bad = lines.where(F.col(delimited.CORRUPT_COLUMN).isNotNull()).select(delimited.FILE_COLUMN, "LINE_NO", delimited.CORRUPT_COLUMN)
        if rejects:
            bad.write.parquet(f"{rejects}/{table}")
        else:
            delimited.refuse_bad_lines(bad, path)
        text = delimited.as_given if table == "cat_enumeration" else null_if_token
        good = lines.where(F.col(delimited.CORRUPT_COLUMN).isNull())
        tables[table] = good.select("LINE_NO", *delimited.typed_columns(types, text))
    return tables
