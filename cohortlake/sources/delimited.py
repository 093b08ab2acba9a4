"""Comma- and tab-separated text: reading raw release files and exporting published tables.

Reading binds columns by header name, never by position, so files whose
columns come in any order read the same. A byte-order mark before the header
is dropped by Spark's reader; blank lines are skipped; CRLF and LF line ends
both work. Quoted fields may hold the separator, doubled quotes and line
breaks, which needs ``multiLine`` parsing: Spark then reads each file in one
task, so large tables with free text should arrive as many files. Tables
without free text are read with ``multiline=False``. Inside quoted fields Spark's parser turns CRLF
into LF.

Writing uses Spark's CSV writer with settings that keep text exactly: no
trimming, no backslash escapes, quotes only where a field needs them, and
null and '' both written as an empty field.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions import null_if_token
from cohortlake.operators.numbering import materialize

# Options shared by reading and writing so that what is written reads back the same.
_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_COLUMN = "_corrupt_line"


FILE_COLUMN = "_file"
# Where a row stands in its input: file, block of the file, and row within the task that read it.
POSITION = (FILE_COLUMN, "_block", "_row")


def _reader(spark: SparkSession, sep: str, multiline: bool):
    return spark.read.options(**_TEXT_OPTIONS).options(sep=sep, header="true", multiLine=str(multiline).lower(), encoding="UTF-8")


def files_by_header(spark: SparkSession, path: str, sep: str = ",") -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` grouped by the column names in their first line; empty files are left out."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(spark.read.text(path).inputFiles()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            line = jvm.java.io.BufferedReader(text).readLine()
        finally:
            stream.close()
        if line:
            header = next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep))
            found.setdefault(tuple(header), []).append(file.toString())
    return found


def _field_count(line: Column, sep: str) -> Column:
    """Fields in a raw line, counting only separators outside quoted fields."""
    unquoted = F.regexp_replace(line, rf'(?<=^|{sep})"(?:[^"]|"")*+"', "")
    return F.size(F.split(unquoted, sep, -1))


def parse_lines(spark: SparkSession, path: str, columns: Iterable[str], sep: str = ",", multiline: bool = True) -> DataFrame:
    """``columns`` of every line as text, with its position and, for a line with too many fields, its raw text.

    Files with different headers are read separately, so columns are bound by
    name whatever their order. Lines with fewer fields than the header are
    padded with null. ``multiline=False`` lets several tasks share one file,
    for tables whose fields hold no line breaks.
    """
    columns = list(columns)
    parts = []
    for header, files in files_by_header(spark, path, sep).items():
        missing = [c for c in columns if c not in header]
        if missing:
            raise ValueError(f"columns missing from the header of {files[0]}: {missing}")
        schema = ", ".join(f"`{c}` string" for c in (*header, CORRUPT_COLUMN))
        # A line's true number of fields is only known when all of them are parsed.
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "columnPruning": "false"}
        parsed = _reader(spark, sep, multiline).schema(schema).options(**options).csv(files)
        # The parser flags short lines too; only long ones are bad.
        line = F.col(CORRUPT_COLUMN)
        parts.append(
            parsed.select(
                *[F.col(f"`{c}`") for c in columns],
                F.when(_field_count(line, sep) > len(header), line).alias(CORRUPT_COLUMN),
                F.col("_metadata.file_path").alias(FILE_COLUMN),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_row"),
            )
        )
    if not parts:
        raise ValueError(f"no header found under {path}")
    return reduce(DataFrame.unionByName, parts)


def as_given(text: Column) -> Column:
    """Text with no null tokens: an empty field is an empty text."""
    return F.coalesce(text, F.lit(""))


def typed_columns(types: Mapping[str, str], text: Callable[[Column], Column] = null_if_token, lenient: bool = False) -> list[Column]:
    """Parsed text columns as their declared types.

    ``text`` is applied to text columns. Whole numbers may be written like
    ``3.0``. A value that does not fit its type is an error, or null when
    ``lenient``.
    """
    typed = []
    for name, type_name in types.items():
        c = F.col(f"`{name}`")
        if type_name == "string":
            typed.append(text(c).alias(name))
            continue
        number = null_if_token(c)
        if type_name in ("int", "bigint"):
            number = F.regexp_replace(number, r"\.0+\z", "")
        typed.append((number.try_cast(type_name) if lenient else number.cast(type_name)).alias(name))
    return typed


def read_by_header(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    sep: str = ",",
    text: Callable[[Column], Column] = null_if_token,
    multiline: bool = True,
) -> DataFrame:
    """Reads delimited files by header name and applies the declared column types.

    ``types`` maps each wanted column to a Spark SQL type; columns are
    returned in that order. A line with more fields than the header, or a
    value that does not fit its type, fails the read.
    """
    lines = parse_lines(spark, path, types, sep, multiline)
    # Spark refuses to read the raw line alone, so the message names a parsed column as well.
    first = F.coalesce(F.col(f"`{next(iter(types))}`"), F.lit(""))
    message = F.concat(F.lit("more fields than the header in "), FILE_COLUMN, F.lit(", line of "), first, F.lit(": "), CORRUPT_COLUMN)
    fits = F.when(F.col(CORRUPT_COLUMN).isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return lines.where(fits).select(*typed_columns(types, text))


def split_bad_lines(spark: SparkSession, path: str, types: Mapping[str, str], sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Separates lines with more fields than the header from the good rows.

    Returns ``(good, bad)``. ``good`` is typed as in ``read_by_header``.
    ``bad`` holds the raw text of each over-long line in ``_corrupt_line``,
    its file in ``_file`` and those of its values that fit their types, which
    may stand in the wrong columns. The lines are parsed and written once.
    """
    lines = materialize(parse_lines(spark, path, types, sep), "csv-parsed")
    long = F.col(CORRUPT_COLUMN).isNotNull()
    good = lines.where(~long).select(*typed_columns(types))
    return good, lines.where(long).select(*typed_columns(types, lenient=True), CORRUPT_COLUMN, FILE_COLUMN)


class BadLinesError(ValueError):
    """Raised by a strict read that met lines with more fields than the header."""


def refuse_bad_lines(bad: DataFrame, path: str) -> None:
    """Raises ``BadLinesError``, showing a few lines, unless ``bad`` is empty."""
    sample = bad.select(CORRUPT_COLUMN).limit(5).collect()
    if sample:
        shown = "; ".join(repr(r[0][:80]) for r in sample)
        raise BadLinesError(f"{path}: lines with more fields than the header, e.g. {shown}")


def read_strict(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """The good rows, or ``BadLinesError`` when any line has more fields than the header."""
    good, bad = split_bad_lines(spark, path, types)
    refuse_bad_lines(bad, path)
    return good


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes tab-separated text with a header, one file per task.

    A field is quoted only when it holds a tab, quote or line break; inner
    quotes are doubled; null and '' are both an empty field; nothing is
    trimmed or backslash-escaped.
    """
    (
        df.write.mode(mode)
        .options(**_TEXT_OPTIONS)
        .options(sep="\t", header="true", nullValue="", emptyValue="", escapeQuotes="true", quoteAll="false")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Reads tab-separated text written by ``write_tsv``; empty fields read as null."""
    return read_by_header(spark, path, types, sep="\t", text=lambda c: c)


def column_types(df: DataFrame) -> dict[str, str]:
    """Column name to Spark SQL type name, in column order."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def tsv_record(columns: list[str]) -> Column:
    """A row as the line that ``write_tsv`` writes for it, without the line end."""
    options = {**_TEXT_OPTIONS, "sep": "\t", "nullValue": "", "emptyValue": "", "escapeQuotes": "true", "quoteAll": "false"}
    return F.to_csv(F.struct(*columns), options)
