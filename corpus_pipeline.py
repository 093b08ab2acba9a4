"""A training corpus from raw documents, in five stages.

Low-quality documents go first, so that the later, dearer stages see fewer
rows; lines that many documents share go before near-duplicates are sought, as
they would make unlike documents look alike. Each stage works on all that the
one before it kept, written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm import decontaminate, jobs, line_dedup, packing, quality, simhash
from cohortlake.llm.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the text rules or are unlike the trusted ones."""
    return quality.drop_low_quality(docs, jobs.trusted_documents(spark, sf_dir))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that at least ten documents share."""
    return line_dedup.drop_shared_lines(docs, min_documents=10).drop("n_lines", "n_dropped")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth is benchmark text."""
    return decontaminate.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("simhash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from the documents of ``sf_dir``."""
    scratch = Scratch(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
