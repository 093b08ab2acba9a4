"""Removal of lines that many documents share.

Most lines occur once, so shuffling all of them to count them is waste. A first
pass hashes every line of every document into two Bloom filters: one for
hashes seen once, one for hashes seen again. Only lines that the second filter
knows are suspects; they alone are shuffled, by their whole text, and counted
exactly. A filter's mistakes cost a few needless suspects, never a wrong line.

The filters are built without moving lines: a task sends the bit positions it
has set, four bytes each, grouped by filter slice, and slices are merged
independently. The merged filter has a fixed upper size (``max_filter_bits``);
beyond its capacity more lines become suspects and the result stays exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.expressions import as_columns, bind
from cohortlake.llm.scratch import Scratch

# Bits set per line, and filter bits provided for each document; a filter is a power of two of bits.
PROBES = 2
BITS_PER_DOCUMENT = 256
SLICE_BITS = 20
MAX_FILTER_BITS = 31


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at both ends and with A-Z lower-cased; lines match by this key."""
    return line.strip().lower()


def _positions(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """The filter positions of each key, one row of ``PROBES`` for each."""
    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(k) for k in keys]), dtype=np.uint64)
    return (hashes & np.uint64((1 << filter_bits) - 1)).astype(np.uint32).reshape(-1, PROBES)


def _distinct_keys(text: bytes | None) -> list[bytes]:
    return [k for k in dict.fromkeys(map(line_key, (text or b"").split(b"\n"))) if k]


def _seen_again(docs: DataFrame, text: str, filter_bits: int) -> dict[int, bytes]:
    """The filter of positions that more than one document has set, as packed bits by slice."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_positions(keys, filter_bits).ravel() for t in batch.column(0) if (keys := _distinct_keys(t.as_py()))]
            if not found:
                continue
            # A document counts once for a position, however many of its lines set it.
            positions, counts = np.unique(np.concatenate([np.unique(p) for p in found]), return_counts=True)
            slices = positions >> SLICE_BITS
            if not len(slices):
                continue
            starts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1]))
            ends = np.append(starts[1:], len(slices))
            yield pa.record_batch(
                {
                    "slice": pa.array(slices[starts].astype(np.int32)),
                    "once": pa.array([positions[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    "again": pa.array([positions[a:b][counts[a:b] > 1].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                }
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict = defaultdict(lambda: np.zeros(1 << SLICE_BITS, dtype=bool))
        again: dict = defaultdict(lambda: np.zeros(1 << SLICE_BITS, dtype=bool))
        for batch in batches:
            for part, seen, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = np.frombuffer(seen, dtype=np.uint32) & np.uint32((1 << SLICE_BITS) - 1)
                again[part][at[once[part][at]]] = True
                once[part][at] = True
                again[part][np.frombuffer(more, dtype=np.uint32) & np.uint32((1 << SLICE_BITS) - 1)] = True
        yield pa.record_batch({"slice": pa.array(list(again), pa.int32()), "bits": pa.array([np.packbits(b).tobytes() for b in again.values()], pa.binary())})

    parts = docs.select(F.col(text).cast("binary")).mapInArrow(local, "slice int, once binary, again binary")
    # The filter's size is fixed by filter_bits, so collecting it is bounded.
    merged = parts.repartition("slice").mapInArrow(merge, "slice int, bits binary").collect()
    return {r["slice"]: bytes(r["bits"]) for r in merged}


def shared_lines(docs: DataFrame, text: str, min_documents: int, scratch: Scratch, keep_first: str | None = None) -> DataFrame:
    """(row columns of ``docs`` except text, text_hash, lines): the numbers of the lines to drop in each document.

    With ``keep_first``, an orderable column, the first occurrence in the
    document with the smallest value stays.
    """
    spark = docs.sparkSession
    wanted = max(1, docs.count()) * BITS_PER_DOCUMENT
    filter_bits = min(MAX_FILTER_BITS, max(SLICE_BITS, int(wanted - 1).bit_length()))
    again = spark.sparkContext.broadcast(_seen_again(docs, text, filter_bits))

    @F.arrow_udf("array<struct<key: binary, lines: array<int>>>")
    def suspects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = np.zeros((1 << filter_bits) // 8, dtype=np.uint8)
        for part, bits in again.value.items():
            packed[part << SLICE_BITS >> 3 : part + 1 << SLICE_BITS >> 3] = np.frombuffer(bits, dtype=np.uint8)
        kind = pa.list_(pa.struct({"key": pa.binary(), "lines": pa.list_(pa.int32())}))
        for texts in batches:
            out = []
            for t in texts:
                numbers = defaultdict(list)
                for n, line in enumerate((t.as_py() or b"").split(b"\n")):
                    numbers[line_key(line)].append(n)
                numbers.pop(b"", None)
                keys = list(numbers)
                at = _positions(keys, filter_bits)
                known = (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
                out.append([{"key": keys[k], "lines": numbers[keys[k]]} for k in np.flatnonzero(known)])
            yield pa.array(out, kind)

    rows = docs.select(*[c for c in docs.columns if c != text], F.xxhash64(text).alias("text_hash"), F.explode(suspects(F.col(text).cast("binary"))).alias("found"))
    rows = scratch.write(rows.select("*", "found.*").drop("found"), "suspect-lines")
    counted = [F.count(F.lit(1)).alias("documents")] + ([F.min(keep_first).alias("first")] if keep_first else [])
    confirmed = rows.groupBy("key").agg(*counted).where(F.col("documents") >= min_documents).drop("documents")
    found = rows.join(confirmed, "key")
    if keep_first:
        later = F.when(F.col(keep_first) == F.col("first"), F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines"))
        found = found.withColumn("lines", later).drop("first")
    same = [c for c in found.columns if c not in ("key", "lines")]
    return found.groupBy(*same).agg(F.flatten(F.collect_list("lines")).alias("lines"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``docs`` with the lines removed that at least ``min_documents`` documents hold, plus n_lines and n_dropped.

    Lines match when they are equal without ASCII white space at both ends and
    with A-Z lower-cased; blank lines are never removed. ``keep_first`` leaves
    the first occurrence, in the document with the smallest id. A null text
    counts as one empty line and comes back empty. A text that loses all its
    lines comes back empty. Repeated rows count as documents of their own.
    Columns of ``docs`` named n_lines or n_dropped are replaced.
    """
    scratch = Scratch(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("line_doc"), F.col(text).alias("line_text"))
    drops = shared_lines(slim, "line_text", min_documents, scratch, "line_doc" if keep_first else None)
    rows = docs.select(F.struct("*").alias("row"))
    same = rows["row"][id_col].eqNullSafe(drops["line_doc"]) & (F.xxhash64(rows["row"][text]) == drops["text_hash"])
    lines = F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n", -1)
    dropped = F.coalesce(F.array_distinct("lines"), F.array().cast("array<int>"))

    def keep(pair):
        left = F.array_except(F.sequence(F.lit(0), F.size(pair["lines"]) - 1), pair["dropped"])
        return F.struct(
            F.array_join(F.transform(left, lambda n: F.get(pair["lines"], n)), "\n").alias(text),
            F.size(pair["lines"]).cast("bigint").alias("n_lines"),
            F.size(pair["dropped"]).cast("bigint").alias("n_dropped"),
        )

    kept = bind(F.struct(lines.alias("lines"), dropped.alias("dropped")), keep)
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    done = rows.join(drops, same, "left").select(*columns, as_columns(kept))
    return done.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
