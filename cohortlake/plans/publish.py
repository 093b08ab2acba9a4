"""Publishing the twelve tables together as one version.

Layout under the target folder::

    versions/<version>/<table>/        Parquet, one folder per table
    versions/<version>/tsv/<table>/    the same table as tab-separated text
    manifests/<version>.json           written last; names the tables and counts, with the declared schema

A version becomes current only when its manifest appears, and the manifest
is written under a temporary name and renamed, so a reader sees either the
previous version or the complete new one. Runs that stop half-way leave a
version folder without a manifest, which no reader ever opens. The current
version is the manifest with the greatest name; names start with the
publish time, so later publishes win.

Each table is computed once: it is written to the new version folder, the
validation report runs over the written copies, and only a clean report
leads to the TSV export and the manifest. A refused version's folder was
made by this run and is removed again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.schema import ENTITIES
from cohortlake.plans.validation import validation_report
from cohortlake.sources.delimited import write_tsv


class PublishRefused(RuntimeError):
    """The validation report was not empty, so nothing was published."""


@dataclass(frozen=True)
class Outcome:
    version: str
    published: bool
    row_counts: dict[str, int]
    violations: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, final = _fs(spark, path)
    tmp = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not move the manifest into place at {path}")


def new_version_name(release: str, current: str | None = None) -> str:
    """Publish time in milliseconds, the release and a random suffix; sorts after the ``current`` version.

    When the clock has gone back, the number follows that of the current version.
    """
    least = int(current.partition("-")[0]) + 1 if current else 0
    return f"{max(least, int(time.time() * 1000)):013d}-{release}-{uuid.uuid4().hex[:8]}"


def version_path(target: str, version: str) -> str:
    return f"{target.rstrip('/')}/versions/{version}"


def current_manifest(spark: SparkSession, target: str) -> dict | None:
    """The manifest of the current version, or None when nothing was ever published."""
    fs, folder = _fs(spark, f"{target.rstrip('/')}/manifests")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    names = sorted(n for n in names if n.endswith(".json"))
    if not names:
        return None
    stream = fs.open(_path(spark, f"{target.rstrip('/')}/manifests/{names[-1]}"))
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def read_published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of the current version."""
    manifest = current_manifest(spark, target)
    if manifest is None:
        raise FileNotFoundError(f"nothing published under {target}")
    if table not in manifest["tables"]:
        raise KeyError(table)
    return spark.read.parquet(f"{version_path(target, manifest['version'])}/{table}")


# Independent table writes and counts run as concurrent Spark jobs, so small
# tables do not leave the cluster idle while large ones run.
PARALLEL_JOBS = 4


def _each(fn, items):
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        return list(pool.map(fn, items))


def stage_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Writes each table once under ``folder`` and returns the written copies."""

    def write(item):
        name, df = item
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, df.sparkSession.read.parquet(path)

    return dict(_each(write, list(tables.items())))


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(_each(lambda item: (item[0], item[1].count()), list(tables.items())))


def publish_catalogue(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    release: str,
    refuse: str = "return",
) -> Outcome:
    """Writes, validates and (when clean) publishes the tables as one new version.

    ``refuse="raise"`` raises ``PublishRefused`` on a non-empty report;
    the default returns an outcome with ``published=False``. Either way the
    previously published version stays current.
    """
    current = current_manifest(spark, target)
    version = new_version_name(release, current and current["version"])
    folder = version_path(target, version)
    staged = stage_tables(tables, folder)
    report = validation_report(staged)
    violations = report.count()
    counts = row_counts(staged)
    if violations:
        fs, path = _fs(spark, folder)
        fs.delete(path, True)
        if refuse == "raise":
            raise PublishRefused(f"{violations} declared-schema violations; nothing published")
        return Outcome(version, False, counts, violations)
    _each(lambda item: write_tsv(item[1], f"{folder}/tsv/{item[0]}"), list(staged.items()))
    manifest = {"version": version, "release": release, "tables": counts, "schema": {n: asdict(e) for n, e in ENTITIES.items()}}
    _write_text_atomically(spark, f"{target.rstrip('/')}/manifests/{version}.json", json.dumps(manifest, sort_keys=True))
    return Outcome(version, True, counts, 0)
