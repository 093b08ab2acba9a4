"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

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


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cohortlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_views(folder: Path):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    """Rows from Spark and DuckDB as comparable, hashable values."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, tuple[str, list]]) -> str:
    """Writes small raw tables, given as (schema, rows), as <folder>/<table>.parquet."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


VARIABLE = (
    "LINE_NO long, RELEASE string, VARIABLE_ID long, VARIABLE_NAME string, LABEL string, DEFINITION_EN string,"
    " DEFINITION_NL string, SUBVARIABLE_OF long, SECTION_NAME string, SUBSECTION_NAME string,"
    " ALT_SECTION_NAME string, ALT_SUBSECTION_NAME string, WIKI_HYPERLINK string"
)
WHO = (
    "LINE_NO long, RELEASE string, PARTICIPANT_ID string, GENDER string, AGE_GROUP_AT1A long, AGE_GROUP_AT2A long,"
    " AGE_GROUP_AT3A long, DATE_OF_BIRTH string, SUBCOHORTDAG3 string, SUBCOHORTDEEP string, SUBCOHORTGWAS string,"
    " SUBCOHORTUGLI string"
)


def clean_release(release: str, extra_variable_id: int | None = None) -> dict:
    """A small, valid release; participant codes are made up for the test."""
    variables = [
        (1, release, 10, "v10", "Label", 'def, "quoted"\nline', "nl", None, "Lab", "Blood", None, None, "http://w/1"),
        (2, release, 11, "v11", None, "", "NA", 10, "Lab", "Urine", "Life", "Smoking", None),
    ]
    if extra_variable_id is not None:
        variables.append((3, release, extra_variable_id, "big", None, None, None, None, None, None, None, None, None))
    return {
        "cat_agegroup": ("LINE_NO long, RELEASE string, AGEGROUP_ID long, LABEL string", [(1, release, 1, "0-10")]),
        "cat_gender": (
            "LINE_NO long, RELEASE string, GENDER_ID long, LABEL string",
            [(1, release, 1, "MALE"), (2, release, 2, "Female ")],
        ),
        "cat_assessment": ("LINE_NO long, RELEASE string, ASSESSMENT_ID long, NAME string", [(1, release, 1, "1A")]),
        "cat_variant": (
            "LINE_NO long, RELEASE string, VARIANT_ID long, NAME string, ASSESSMENT_ID long, REMARK string",
            [(1, release, 101, "baseline", 1, None), (2, release, 102, "follow-up", 1, "x")],
        ),
        "cat_variable": (VARIABLE, variables),
        "cat_enumeration": (
            "LINE_NO long, RELEASE string, VARIABLE_ID long, ENUMERATION_CODE long, ENUMERATION_NL string,"
            " ENUMERATION_EN string",
            [(1, release, 10, 1, "ja", "yes"), (2, release, 10, 2, "NA", "")],
        ),
        "cat_whatwhen": (
            "LINE_NO long, RELEASE string, VARIABLE_ID long, VARIANT_ID long",
            [(1, release, 10, 101), (2, release, 11, 102), (3, release, 10, 102)],
        ),
        "cat_who": (
            WHO,
            [
                (1, release, "LL0000000002", "1", 1, None, None, "1975", "0", "1", "0", "1"),
                (2, release, "LL0000000001", "2", 1, None, None, "1980", "1", "0", "0", "0"),
            ],
        ),
        "cat_whowhen": (
            "LINE_NO long, RELEASE string, PARTICIPANT_ID string, VARIANT_ID long",
            [(1, release, "LL0000000001", 101), (2, release, "LL0000000002", 102), (3, release, "LL0000000009", 101)],
        ),
    }
