"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, the majority over the hashes of all
word shingles of a text, so small edits flip few bits. To find all fingerprints
within a few differing bits, each is cut into segments: two fingerprints that
differ in at most ``d`` of 64 bits differ in at most ``d // segments`` bits of
some segment. One side of the join therefore lists every value within that
small distance of each segment, the other side lists the segments themselves,
equal values meet, and the whole distance decides.

Documents with equal fingerprints form one class before the search, so
thousands of copies cost one probe. Only fingerprints and ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.components import connected_components
from cohortlake.llm.scratch import Scratch

BITS = 64
HASH_SEED = 42
# Hashes are counted in blocks of this many shingles, which bounds the memory of very long texts.
BLOCK = 1 << 18


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer than ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : min(start + BLOCK, count) + size - 1]
        grams = zip(*(part[k:] for k in range(size)), strict=False)
        digests = b"".join([xxhash.xxh64_digest(b" ".join(g), HASH_SEED) for g in grams])
        ones += np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash of a text column, as a 64-bit number."""

    @F.arrow_udf("bigint")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    column = F.col(text) if isinstance(text, str) else text
    return of_texts(column.cast("binary"))


def _ball(width: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits out of ``width``."""
    return [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(width), k)]


def close_fingerprints(prints: DataFrame, column: str, max_distance: int, segments: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct values of ``column`` that differ in 1 to ``max_distance`` bits."""
    width = BITS // segments
    part = [F.shiftrightunsigned(F.col(column), k * width).bitwiseAND((1 << width) - 1) for k in range(segments)]
    distinct = prints.select(column).distinct()
    keyed = F.explode(F.array(*[F.struct(F.lit(k).alias("segment"), p.alias("value")) for k, p in enumerate(part)]))
    table = distinct.select(F.col(column).alias("b"), keyed.alias("key")).select("b", "key.segment", "key.value")
    masks = F.array(*[F.lit(m).cast("bigint") for m in _ball(width, max_distance // segments)])
    probes = table.withColumnRenamed("b", "a").select("a", "segment", "value", F.explode(masks).alias("mask"))
    probes = probes.select("a", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    same = (probes.segment == table.segment) & (probes.value == table.value)
    # The table's size is estimated before the probes are expanded, so without the hint they could be broadcast.
    return probes.join(table.hint("merge"), same & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over
    links. Null and empty texts share fingerprint 0 and are linked like any
    other. Repeated rows keep one result row each. Null ids get a row, but
    never name a component that has other ids.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.write(docs.select(F.col(id_col), fingerprint(text, shingle).alias("fingerprint")), "fingerprints")
    pairs = close_fingerprints(prints, "fingerprint", max_distance)
    roots = connected_components(pairs, "a", "b", scratch).withColumnRenamed("node", "fingerprint")
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")).join(roots, "fingerprint", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """``docs`` without the documents that are linked to one of a smaller id; columns stay as they are.

    An id stands for one document: rows that repeat an id stay or go together.
    Rows with a null id stay.
    """
    found = near_duplicates(docs, id_col, text, shingle, max_distance)
    extra = found.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti")
