"""The prefix trie of conversations: which openings they share, and how many tokens sharing them saves.

Each conversation becomes a path of short turn digests. Sorted by path, all
members of a node lie side by side, so one pass over sorted rows finds nodes
with a stack of the open ones. Sorted rows are dealt to shards by range. The
splitters between shards include the conversation's id, so a conversation that
very many others repeat is spread like any other rows.

Only nodes on the path of a splitter can have members in several shards. These
paths form the skeleton, a small trie that every task receives. A task finishes
all other nodes by itself and reports its part of each skeleton node; the parts
are added up, and rolled up from the skeleton's leaves to its root. The skeleton
has at most one path for each shard, whatever the number of conversations.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cohortlake.llm.scratch import Scratch

# A turn in a path: a 128-bit digest of its role and text, then its number of words.
DIGEST_BYTES, TURN_BYTES = 16, 20
# A shard's bytes of paths, and the sampled conversations for each splitter.
SHARD_BYTES = 8 << 20
SAMPLE = 16
# The most conversation ids in one row of a skeleton node's part.
IDS_A_ROW = 20_000
WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class Trie:
    """``nodes`` (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends, shared), one row each.

    ``ends`` lists the conversations that end at a node, in ascending order. For
    the few nodes that have a number in ``shared`` it is null, and ``shared_ends``
    (shared, ends) holds consecutive parts of it, as there is no bound on its length.
    """

    nodes: DataFrame
    shared_ends: DataFrame


class Skeleton:
    """The trie of all splitter paths; node 0 is the root, and parents come before their children."""

    def __init__(self, paths: list[bytes]):
        self.parents, self.depths, self.words = [-1], [0], [0]
        self._children: dict[tuple[int, bytes], int] = {}
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                turn = path[at : at + TURN_BYTES]
                if (node, turn) not in self._children:
                    self._children[node, turn] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                    self.words.append(words_of(turn))
                node = self._children[node, turn]

    def child(self, node: int | None, turn: bytes) -> int | None:
        return None if node is None else self._children.get((node, turn))


class Node:
    """An open node, with what is known of its members and subtree."""

    __slots__ = ("children", "depth", "ends", "first", "n_children", "n_convs", "n_leaves", "saved", "shared", "words")

    def __init__(self, depth: int, words: int, shared: int | None):
        self.depth, self.words, self.shared = depth, words, shared
        self.clear()

    def clear(self) -> None:
        self.first = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends: list = []
        self.children: list[Node] = []

    def add(self, first: object, n_convs: int) -> None:
        self.n_convs += n_convs
        if first is not None and (self.first is None or first < self.first):
            self.first = first

    def finish(self) -> None:
        """Counts the node itself, once its members and children are complete."""
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved += max(0, self.n_convs - 1) * self.words

    def add_child(self, child: Node) -> None:
        self.add(child.first, child.n_convs)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def row(self, parent: Node | None) -> tuple:
        above = (parent.first, parent.shared) if parent else (None, None)
        return (self.first, self.depth, *above, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends, self.shared)


def words_of(turn: bytes) -> int:
    return int.from_bytes(turn[DIGEST_BYTES:], "big")


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from their start."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // TURN_BYTES
    a, b = (np.frombuffer(p, dtype=np.uint8, count=size) for p in (one, other))
    return int(np.argmax(a != b)) // TURN_BYTES


def trie_rows(conversations: Iterator[tuple[object, bytes]], skeleton: Skeleton) -> Iterator[tuple]:
    """A row for each node of a shard and each part of a skeleton node, from (id, path) sorted by path and id."""
    opened = [Node(0, 0, 0)]

    def close() -> Iterator[tuple]:
        node = opened.pop()
        if node.shared is not None:
            yield node.row(None)
            return
        node.finish()
        yield from (child.row(node) for child in node.children)
        node.children = []
        opened[-1].add_child(node)
        if opened[-1].shared is None:
            opened[-1].children.append(node)  # waits for the parent's smallest member
        else:
            yield node.row(Node(0, 0, opened[-1].shared))

    last = b""
    for own, path in conversations:
        common = shared_turns(last, path)
        while len(opened) > common + 1:
            yield from close()
        for at in range(common * TURN_BYTES, len(path), TURN_BYTES):
            turn = path[at : at + TURN_BYTES]
            opened.append(Node(len(opened), words_of(turn), skeleton.child(opened[-1].shared, turn)))
        opened[-1].ends.append(own)
        opened[-1].add(own, 1)
        if opened[-1].shared is not None and len(opened[-1].ends) == IDS_A_ROW:
            yield opened[-1].row(None)
            opened[-1].clear()
        last = path
    while opened:
        yield from close()


def conversation_paths(turns: DataFrame, id_col: str, order: str, role: str, text: str, more: DataFrame | None) -> DataFrame:
    """(id, path) for each conversation of ``turns`` or ``more``."""
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    digest = F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said))
    turn = F.concat(digest, F.lpad(F.hex(F.regexp_count(said[1], F.lit(WORD))), 2 * (TURN_BYTES - DIGEST_BYTES), "0"))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(order).alias("order"), turn.alias("turn")).alias("said"))
    if more is not None:
        rows = rows.unionByName(more.select(F.col(id_col).alias("id")), allowMissingColumns=True)
    paths = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return paths.select("id", F.unhex(F.array_join("said.turn", "")).alias("path"))


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, object]]:
    """At most ``shards`` - 1 keys (path, id) that cut sampled conversations into parts of about equal bytes."""
    sample = paths.orderBy(F.xxhash64("id"), "id").limit(SAMPLE * shards).collect()
    keys = sorted((bytes(r["path"]), r["id"]) for r in sample)
    weights = np.cumsum([len(path) + TURN_BYTES for path, _ in keys])
    at = np.searchsorted(weights, np.arange(1, shards) * (weights[-1] / shards)) if keys else []
    return [keys[k] for k in sorted(set(at))]


def _shared_rows(parts: list, skeleton: Skeleton) -> list[tuple]:
    """The rows of the skeleton's nodes, from the sums of their parts."""
    nodes = [Node(depth, words, k) for k, (depth, words) in enumerate(zip(skeleton.depths, skeleton.words, strict=True))]
    for part in parts:
        node = nodes[part["shared"]]
        node.first, node.n_convs, node.n_children, node.n_leaves, node.saved = part["conv_id"], *(part[c] for c in COUNTS)
    for node, parent in zip(reversed(nodes), reversed(skeleton.parents), strict=True):
        node.finish()
        if parent >= 0:
            nodes[parent].add_child(node)
    above = [nodes[p].first if p >= 0 else None for p in skeleton.parents]
    return [(n.shared, n.first, n.depth, p, n.n_convs, n.n_children, n.n_leaves, n.saved) for n, p in zip(nodes, above, strict=True)]


def prefix_trie(
    turns: DataFrame, id_col: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", more: DataFrame | None = None
) -> Trie:
    """The trie of all openings of the conversations in ``turns``.

    A node is a distinct sequence of the first ``depth`` turns, from the root
    without turns. Its members are the conversations that start with it;
    ``conv_id``, the smallest of them, names it together with ``depth``.
    ``n_leaves`` counts the childless nodes of its subtree. ``saved_tokens`` is
    what its subtree saves when each of its turns is processed once instead of
    once for each member: the words of the turn times the other members.

    Turns go by ``order``, nulls first; those of equal order by a digest of their
    content. A null role or text counts as empty. Repeated rows are turns of
    their own. ``more`` names conversations, in a column ``id_col``, that exist
    even if they have no turns. Rows with a null id are ignored. Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark)
    paths = scratch.write(conversation_paths(turns, id_col, order, role, text, more), "conversation-paths")
    size = paths.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    splitters = choose_splitters(paths, shards)
    shared = spark.sparkContext.broadcast((splitters, Skeleton([path for path, _ in splitters])))

    @F.arrow_udf(IntegerType())
    def shard(ids: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value[0], key) for key in zip(keys.to_pylist(), ids.to_pylist(), strict=True)], pa.int32())

    kind = paths.schema["id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, depth bigint, parent_conv_id {kind}, parent_shared int, n_convs bigint, n_children bigint, n_leaves bigint,"
        f" saved_tokens bigint, ends array<{kind}>, shared int"
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None

        def rows() -> Iterator[tuple]:
            nonlocal own
            for batch in batches:
                own = batch.column(0).type
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [own, pa.int64(), own, pa.int32(), *[pa.int64()] * 4, pa.list_(own), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

        found: list[tuple] = []
        for row in trie_rows(rows(), shared.value[1]):
            found.append(row)
            if len(found) == 5000:
                yield batch_of(found)
                found = []
        if own is not None and found:
            yield batch_of(found)

    dealt = paths.withColumn("shard", shard("id", "path")).repartitionById(shards, "shard").select("id", "path")
    found = scratch.write(dealt.sortWithinPartitions("path", "id").mapInArrow(build, schema), "trie-nodes")
    parts = found.where("shared is not null")
    sums = parts.groupBy("shared").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS]).collect()
    above = f"shared int, conv_id {kind}, depth bigint, parent_conv_id {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    skeleton = spark.createDataFrame(_shared_rows(sums, shared.value[1]) if sums else [], above)
    local = found.where("shared is null").join(
        skeleton.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("shared_parent")), "parent_shared", "left"
    )
    local = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).drop("parent_shared", "shared_parent")
    return Trie(local.unionByName(skeleton, allowMissingColumns=True), parts.where(F.size("ends") > 0).select("shared", "ends"))
