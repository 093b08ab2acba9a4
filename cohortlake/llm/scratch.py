"""Tables that a job writes to the shared checkpoint folder.

Writing an intermediate table cuts its lineage: a lost executor costs one
re-read of files instead of a rerun of everything before, and a later join
sees the rows that were written, not rows computed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.session import remove_own_folder, scratch_path


class Scratch:
    """Writes intermediate tables and removes those that a later one replaces."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        # Holding the tables keeps their ids from being used again.
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as read back from its own new Parquet folder."""
        path = scratch_path(self._spark, name)
        df.write.option("compression", "zstd").parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written[id(table)] = table, path
        return table

    def remove(self, table: DataFrame) -> None:
        """Deletes the folder of a table that this object wrote; nothing may read it afterwards."""
        remove_own_folder(self._spark, self._written.pop(id(table))[1])

    def finish(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a job's result and deletes all tables that this object wrote before."""
        before = list(self._written)
        result = self.write(df, name)
        for table in before:
            remove_own_folder(self._spark, self._written.pop(table)[1])
        return result
