"""Near-duplicate vectors by random-hyperplane sign hashing.

The signs of a vector's products with random hyperplanes form a key, and close
vectors often have equal keys. Several tables, each with hyperplanes of its own,
make sure that a pair of the wanted cosine meets in at least one of them with
probability ``recall``. Only ids and keys are shuffled for that; vectors follow
where a key is shared.

Links are confirmed by the exact cosine, in three steps that never list all
pairs of a group:

1. The vectors of a key are compared with one of them, the leader, and joined
   into components.
2. Where a key still holds vectors of several components, those outside the
   leader's component are compared with all others of the key.
3. Links are then counted inside each component, whether or not their ends ever
   shared a key. In a large component, vectors within half the wanted angle of
   its centre are all linked to each other, by the triangle inequality. Only the
   others are compared.

Comparisons run as matrix products over blocks of about ``block`` rows a side,
so a group of any size is spread over many tasks. Equal vectors are one row
throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cohortlake.llm.components import connected_components
from cohortlake.llm.scratch import Scratch

# Keys have this many bits more than it takes to number the vectors, so unlike vectors seldom share one.
SPARE_BITS = 3
SEED = 11
# How many members of a large component give its centre, on average. Any centre gives right counts.
CENTRE_SAMPLE = 64
# Odd multipliers that mix the bits of a key, its table and the length of its vector.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
# Sure links keep this distance from the wanted cosine, far more than rounding can move one.
MARGIN = 1e-9


def table_sizes(n_vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """The bits of a key, and how many tables find a pair of ``similarity`` with probability ``recall``."""
    bits = min(62, max(8, math.ceil(math.log2(max(2, n_vectors))) + SPARE_BITS))
    agree = 1 - math.acos(similarity) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree**bits))


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as rows of length 1, filled up with zeros, and how many numbers each has."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    largest = np.abs(rows).max(axis=1, initial=0, keepdims=True)
    rows /= np.where(largest > 0, largest, 1)  # so that no square is too small or too large
    return rows / np.where(largest > 0, np.linalg.norm(rows, axis=1, keepdims=True), 1), sizes


@lru_cache(maxsize=4)
def hyperplanes(width: int, count: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((width, count))


def sign_keys(column: pa.Array, bits: int, tables: int) -> np.ndarray:
    """One row of ``tables`` keys for each vector."""
    vectors, sizes = unit_vectors(column)
    signs = (vectors @ hyperplanes(vectors.shape[1], tables * bits) > 0).reshape(-1, tables, bits)
    keys = (signs @ (1 << np.arange(bits))).astype(np.uint64) * MIX[0]
    keys ^= keys >> np.uint64(31)
    keys = (keys + np.arange(tables, dtype=np.uint64) * MIX[1] + sizes.astype(np.uint64)[:, None] * MIX[2]) * MIX[0]
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def _keys(nodes: DataFrame, bits: int, tables: int) -> DataFrame:
    """(node, key): each vector with its key in every table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                keys = pa.array(sign_keys(part.column(1), bits, tables).ravel())
                rows = pa.array(np.repeat(np.arange(len(part)), tables))
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), keys], names=["node", "key"])

    return nodes.select("node", "vector").mapInArrow(sign, "node bigint, key bigint")


@F.arrow_udf(DoubleType())
def cosine(one: pa.Array, other: pa.Array) -> pa.Array:
    """The cosine of two vectors; 0 for vectors of different lengths."""
    (a, n), (b, m) = unit_vectors(one), unit_vectors(other)
    width = min(a.shape[1], b.shape[1])
    return pa.array(np.where(n == m, np.einsum("ij,ij->i", a[:, :width], b[:, :width]), 0.0))


@F.arrow_udf(ArrayType(DoubleType()))
def centre(groups: pa.Array) -> pa.Array:
    """The mean direction of each list of vectors."""
    return pa.array([unit_vectors(g.values)[0].mean(axis=0) for g in groups], pa.list_(pa.float64()))


def _leader_links(shared: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """(node, leader) for vectors that are linked to the leader of a key they share."""
    pairs = shared.where("node != leader").select("node", "leader").distinct()
    leaders = vectors.select(F.col("node").alias("leader"), F.col("vector").alias("leader_vector"))
    return pairs.join(vectors, "node").join(leaders, "leader").where(cosine("vector", "leader_vector") >= similarity).select("node", "leader")


def _blocks(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` laid out in blocks, so that each row that ``seeks`` meets every row of its ``family`` in one of them.

    Seekers and the whole family are each cut into chunks, and a block holds one
    chunk of either. Adds ``block``, and ``left`` and ``right`` for the sides
    that a row is on. Families without seekers are left out.
    """
    counts = rows.groupBy("family").agg(F.count_if("seeks").alias("seekers"), F.count(F.lit(1)).alias("size"))
    chunks = counts.where("seekers > 0").select(
        "family", F.ceil(F.col("seekers") / block).alias("lefts"), F.ceil(F.col("size") / block).alias("rights")
    )
    left, right = (F.pmod(F.xxhash64("node"), n) for n in ("lefts", "rights"))

    def place(row: Column, column: Column) -> Column:
        return F.struct(row.cast("bigint").alias("left"), column.cast("bigint").alias("right"))

    found = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("lefts") - 1), lambda k: place(k, right))
    seeking = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rights") - 1), lambda k: place(left, k))
    places = F.when(F.col("seeks"), F.array_union(found, seeking)).otherwise(found)
    return rows.join(chunks, "family").select("*", F.explode(places).alias("at")).select(
        *rows.columns,
        F.concat_ws(":", "family", "at.left", "at.right").alias("block"),
        (F.col("seeks") & (F.col("at.left") == left)).alias("left"),
        (F.col("at.right") == right).alias("right"),
    )


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for each block, from batches sorted by ``block``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        ends = pc.run_end_encode(table["block"].combine_chunks()).run_ends.to_pylist() if len(table) else []
        for start, end in zip([0, *ends], ends[:-1], strict=False):
            yield table.slice(start, end - start)
        rest = table.slice(ends[-2] if len(ends) > 1 else 0)
    if rest is not None and len(rest):
        yield rest


def _compare(
    rows: DataFrame, block: int, similarity: float, result: Callable[[pa.Table, pa.Table, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """``result(left, right, linked)`` of every block, where ``linked`` says which of its rows are linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            left, right = (table.filter(table[side]) for side in ("left", "right"))
            (a, n), (b, m) = (unit_vectors(t["vector"].combine_chunks()) for t in (left, right))
            width = min(a.shape[1], b.shape[1])
            linked = (a[:, :width] @ b[:, :width].T >= similarity) & (n[:, None] == m)
            linked &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
            yield result(left, right, linked)

    laid = _blocks(rows, block)
    return laid.repartition("block").sortWithinPartitions("block").mapInArrow(compare, schema)


def _family_links(left: pa.Table, right: pa.Table, linked: np.ndarray) -> pa.RecordBatch:
    """The pairs of components that links of a block join."""
    ours, theirs = (np.unique(t["component"].to_numpy(), return_inverse=True) for t in (left, right))
    a, b = np.nonzero(linked)
    pairs = np.unique(ours[1][a] * len(theirs[0]) + theirs[1][b])
    return pa.record_batch({"one": pa.array(ours[0][pairs // max(1, len(theirs[0]))]), "other": pa.array(theirs[0][pairs % max(1, len(theirs[0]))])})


def _link_counts(left: pa.Table, right: pa.Table, linked: np.ndarray) -> pa.RecordBatch:
    """How many vectors each row of a block is linked to; rows that seek nothing count the seekers only."""
    waits = ~right["seeks"].to_numpy()
    counts = linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ linked[:, waits]
    nodes = left["node"].to_numpy(), right["node"].to_numpy()[waits]
    return pa.record_batch({"node": pa.array(np.concatenate(nodes)), "links": pa.array(np.concatenate(counts))})


def _components(vectors: DataFrame, n: int, similarity: float, recall: float, block: int, scratch: Scratch) -> DataFrame:
    """(node, component) for vectors that are linked to others."""
    keys = scratch.write(_keys(vectors, *table_sizes(n, similarity, recall)), "vector-keys")
    # Flipping the bits of its key gives each key an order of its own, so a vector meets other leaders elsewhere.
    leader = F.min(F.col("node").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key")).alias("leader")
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size"), leader).where("size > 1")
    shared = scratch.write(keys.join(crowded, "key"), "shared-keys")
    found = connected_components(_leader_links(shared, vectors, similarity), "node", "leader", scratch)
    # With two vectors in a key, the leader has seen them all.
    named = shared.where("size > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))).alias("first")
    mixed = named.groupBy("key").agg(first, F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rows = named.join(mixed, "key").select(F.col("key").alias("family"), "node", "component", (F.col("component") != F.col("first")).alias("seeks"))
    more = _compare(rows.join(vectors, "node"), block, similarity, _family_links, "one bigint, other bigint")
    joined = connected_components(more, "one", "other", scratch).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    # A vector that had no link so far is a component of its own there.
    alone = joined.select(F.col("component").alias("node")).join(found, "node", "left_anti")
    parts = found.unionByName(alone.withColumn("component", F.col("node")))
    whole = parts.join(joined, "component", "left")
    return scratch.write(whole.select("node", F.coalesce("whole", "component").alias("component")), "vector-components")


def _link_totals(members: DataFrame, similarity: float, block: int, scratch: Scratch) -> DataFrame:
    """(node, links) for the ``members`` (node, component, copies, vector) of all components."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
    sample = members.join(sizes, "component").where(F.pmod(F.xxhash64("node"), "size") < CENTRE_SAMPLE)
    centres = sample.groupBy("component").agg(F.collect_list("vector").alias("some")).select("component", centre("some").alias("centre"))
    away = cosine("vector", F.coalesce("centre", F.array().cast("array<double>"))) < math.cos(math.acos(similarity) / 2) + MARGIN
    rows = members.join(centres, "component", "left").select(F.col("component").alias("family"), "node", "copies", "vector", away.alias("seeks"))
    rows = scratch.write(rows, "component-vectors")
    compared = _compare(rows, block, similarity, _link_counts, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    near = rows.where("not seeks").groupBy("family").agg(F.sum("copies").alias("near"))
    sure = F.when(F.col("seeks"), F.lit(0)).otherwise(F.col("near") - F.col("copies"))
    totals = rows.drop("vector").join(compared, "node", "left").join(near, "family", "left")
    return totals.select("node", (F.coalesce("links", F.lit(0)) + sure).alias("links"))


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", similarity: float = 0.95, recall: float = 0.98, block: int = 2048
) -> DataFrame:
    """(``id_col``, n_links, component_id) for every row of ``rows``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``similarity``. ``n_links`` counts the other rows linked to a row, and
    ``component_id`` is the smallest id reachable over links, its own included.
    A link is lost only where no chain of shared keys joins its ends; ``recall``
    is the chance that a pair of just the wanted similarity shares a key.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, and
    those with a null id, link with nothing. Vectors of different lengths are
    never linked. Rows that repeat an id are vectors of their own. An empty table
    gives no rows.
    """
    scratch = Scratch(rows.sparkSession)
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_col).isNotNull() & ~unusable & F.exists(vector, lambda x: x != 0)
    same = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    named = rows.select(F.col(id_col).alias("id"), F.when(usable, F.col(vector)).alias("vector"), F.when(usable, same).alias("same"))
    classes = named.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    # The numbers are fixed once written.
    classes = scratch.write(classes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    vectors = classes.select("node", "vector")
    found = _components(vectors, classes.count(), similarity, recall, block, scratch)
    links = _link_totals(found.join(classes.select("node", "copies", "vector"), "node"), similarity, block, scratch)
    placed = classes.drop("vector").join(found, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(firsts, "component").select("same", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return named.drop("vector").join(placed, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
