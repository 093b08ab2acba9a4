"""One job per operator over the tables of a corpus folder.

Each job takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and
its companions, applies an operator to the whole table and reduces its output
to ids, counts and digests that are cheap to store and compare between runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import decontaminate, licenses, line_dedup, packing, passages, prefix_trie, quality, sharding, simhash, token_alignment, vectors, web_text


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokeniser in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and which items they come from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read(spark, root, "benchmark")).select("doc_id", "hits")
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        decontaminate.hit_words().alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document's line counts and the digest of its text without widely shared lines."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its tokens."""
    packed = packing.pack_documents(read(spark, root, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest document among its near-duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_distance=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in every document."""
    return licenses.find_licenses(read(spark, root, "documents"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read(spark, root, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics, its likeness to trusted documents, and the verdict."""
    return quality.rate_documents(read(spark, root, "documents"), trusted_documents(spark, root))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = web_text.extract_articles(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 16 shards of equal row counts, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = sharding.assign_shards(docs, "same_text", n_shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that several documents share, in each of them."""
    return passages.repeated_passages(read(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicates each vector has, its component, and whether it is the one to keep."""
    found = vectors.near_duplicate_vectors(read(spark, root, "embeddings"), similarity=0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def joined_digests(parts: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """(``key``, digest): the SHA-256 of each key's texts, joined by commas in their order, read one after another."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            for own, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if own != last and last is not None:
                    yield pa.record_batch({key: pa.array([last], batch.column(0).type), "digest": [state.hexdigest()]})
                    state = hashlib.sha256()
                elif last is not None:
                    state.update(b",")
                state.update(part.as_py().encode())
                last, kind = own, batch.column(0).type
        if last is not None:
            yield pa.record_batch({key: pa.array([last], kind), "digest": [state.hexdigest()]})

    ordered = parts.repartition(key).sortWithinPartitions(key, order).select(key, text)
    return ordered.mapInArrow(digest, f"{key} {parts.schema[key].dataType.simpleString()}, digest string")


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening that conversations share or hold alone, with a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, more=conversations)
    parts = trie.shared_ends.select("shared", F.get("ends", F.lit(0)).alias("first"), F.array_join("ends", ",").alias("ids"))
    shared = joined_digests(parts, "shared", "first", "ids")
    own = F.sha2(F.array_join(F.coalesce("ends", F.array().cast("array<string>")), ","), 256)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie.nodes.join(shared, "shared", "left").select(*columns, F.coalesce("digest", own).alias("ends_sha256"))


def token_links(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokeniser lie over each other in each document."""
    files = [os.path.join(folder or os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
    aligned = token_alignment.align_tokens(read(spark, root, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
