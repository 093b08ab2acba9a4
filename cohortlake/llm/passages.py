"""Passages that several documents share, word for word or nearly so.

Exact repeats are found wherever they stand. Each run of as many words as a
passage must have is named by the least hash of the shorter runs inside it, so
equal runs have equal names. Only runs whose name occurs in several documents
are then compared, each by its own hash; overlapping ones give a repeat its true
ends.

Near copies are found by comparing pieces. Texts are cut at ends of
sentences or lines, at those whose last words hash to less than at all other
ends nearby. Only the words around a cut decide it, so copies are cut alike
whatever stands before them, and short lines join into one piece.

Equal pieces fall together by hash. Others are linked if their sets of word
shingles have a Jaccard similarity of ``SIMILARITY``. Such sets lack so few of
each other's shingles that the two least hashes they share are among the first of
both. Those first hashes are a piece's marks, and pieces that share two marks meet
in a band. They are compared with one of them, the band's leader; those unlike it
get a new leader, ``LEADERS`` times in all. This joins large groups of near copies
without comparing all their pairs. What a band still holds of different components
is then compared pair by pair, so no link between components is missed. Sketches of
the sets show first that most of these pairs differ too much, without the sets
themselves. Components of the links are the classes of a piece.

The first document with a run or piece keeps it; in the others it is reported
for removal. This is decided for each by itself, before neighbours are joined,
so some document keeps every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.components import connected_components
from cohortlake.llm.expressions import bind, shingle_hashes
from cohortlake.llm.scratch import Scratch

SHINGLE = 5
MIN_PIECE = 12
# How often the pieces of a band are compared with a leader before the rest is compared pair by pair.
LEADERS = 4
SIMILARITY = 0.8
# Odd multipliers that mix the hashes of a run's words into one value.
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
MIX = np.uint64(0x9E3779B97F4A7C15)
PIECE = "first_word bigint, end_word bigint, piece bigint, marks array<bigint>, words string"


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from the hashes of the words."""
    runs, length = words, 1
    for digit in f"{size:b}"[1:]:
        # Two neighbouring runs make one of twice the length.
        runs = runs[:-length] * np.uint64(pow(int(MULTIPLIER), length, 1 << 64)) + runs[length:]
        length *= 2
        if digit == "1":
            runs = runs[:-1] * MULTIPLIER + words[length:]
            length += 1
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return runs ^ (runs >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def cut_pieces(text: bytes | None) -> tuple[list[bytes], np.ndarray, list[tuple[int, int]]]:
    """The lower-cased words of a text, their hashes, and the (start, end) of each piece."""
    words: list[bytes] = []
    ends = []
    for line in (text or b"").lower().split(b"\n"):
        start = len(words)
        words += line.split()
        ends += [k + 1 for k in range(start, len(words)) if words[k][-1] in b".!?" or k + 1 == len(words)]
    hashes = word_hashes(words)
    # The last two words before an end rank it; equal ranks go by place.
    ranks = [(int(hashes[e - 1] ^ (hashes[e - 2] >> np.uint64(1))) if e > 1 else 0, e) for e in ends]
    cuts, low = [0], 0
    for k, end in enumerate(ends):
        while ends[low] <= end - MIN_PIECE:
            low += 1
        high = k + 1
        while high < len(ends) and ends[high] < end + MIN_PIECE:
            high += 1
        if min(ranks[low:high]) == ranks[k]:
            cuts.append(end)
    cuts.append(len(words))
    return words, hashes, [(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b - a >= MIN_PIECE]


def piece_marks(shingles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The marks of pieces, end to end, and how many each has, from the hashes of their shingles.

    A similar set shares at least ``SIMILARITY`` of a piece's shingles, so the second
    least that both have stands before all but one less than that many.
    """
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    values = np.concatenate(shingles).view(np.int64) if shingles else np.array([], dtype=np.int64)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1]))[: len(owner)]
    owner, values = owner[first], values[first]
    sizes = np.bincount(owner, minlength=len(shingles))
    marks = np.minimum(sizes, sizes - np.ceil(SIMILARITY * sizes - 1e-6).astype(np.int64) + 2)
    return values[np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] < marks[owner]], marks


def run_names(words: np.ndarray, size: int) -> np.ndarray:
    """The name of each run of ``size`` words: the least hash of the runs of half that size inside it."""
    half = (size + 1) // 2
    names, width = run_hashes(words, half).view(np.int64), 1
    while width < size - half + 1:
        step = min(width, size - half + 1 - width)
        names = np.minimum(names[:-step], names[step:])
        width += step
    return names


def _repeated_runs(docs: DataFrame, id_col: str, text: str, size: int, scratch: Scratch) -> DataFrame:
    """(``id_col``, first_word, end_word, first_doc) for each run of ``size`` words that several documents hold."""
    slim = docs.select(F.col(id_col), F.col(text).cast("binary").alias("content"))
    kind = f"`{id_col}` {slim.schema[0].dataType.simpleString()}"

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(run_names(word_hashes((content.as_py() or b"").lower().split()), size)) for content in batch.column(1)]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            names = np.concatenate(found) if found else np.array([], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.int64())], names=[id_col, "name"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                starts, found = [], []
                for content, shared in zip(part.column(1), part.column(2), strict=True):
                    words = word_hashes((content.as_py() or b"").lower().split())
                    starts.append(np.flatnonzero(np.isin(run_names(words, size), shared.values.to_numpy())))
                    found.append(run_hashes(words, size).view(np.int64)[starts[-1]])
                rows = np.repeat(np.arange(len(part)), [len(s) for s in starts])
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(np.concatenate(starts), pa.int64()), pa.array(np.concatenate(found), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "first_word", "run"])

    def shared(table: DataFrame, key: str) -> DataFrame:
        spread = table.groupBy(key).agg(F.min(id_col).alias("first_doc"), F.max(id_col).alias("last_doc"))
        return scratch.write(spread.where("first_doc < last_doc").drop("last_doc"), f"shared-{key}s")

    names = scratch.write(slim.mapInArrow(name, f"{kind}, name bigint"), "run-names")
    wanted = names.join(shared(names, "name"), "name", "left_semi").groupBy(id_col).agg(F.collect_set("name").alias("names"))
    runs = scratch.write(slim.join(wanted, id_col).mapInArrow(pick, f"{kind}, first_word bigint, run bigint"), "runs")
    scratch.remove(names)
    found = runs.join(shared(runs, "run"), "run")
    return found.select(id_col, "first_word", (F.col("first_word") + size).alias("end_word"), "first_doc")


def _pieces(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows, spans, shingles, texts = [], [], [], []
                for row, content in enumerate(part.column(1)):
                    words, hashes, pieces = cut_pieces(content.as_py())
                    if pieces:
                        rows += [row] * len(pieces)
                        spans += pieces
                        runs = run_hashes(hashes, SHINGLE)
                        shingles += [runs[a : b - SHINGLE + 1] for a, b in pieces]
                        texts += [b" ".join(words[a:b]) for a, b in pieces]
                marks, counts = piece_marks(shingles)
                columns = [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([a for a, _ in spans], pa.int64()),
                    pa.array([b for _, b in spans], pa.int64()),
                    pa.array(np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(marks)),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "first_word", "end_word", "piece", "marks", "words"])

    slim = docs.select(F.col(id_col), F.col(text).cast("binary").alias("content"))
    return slim.mapInArrow(cut, f"`{id_col}` {slim.schema[0].dataType.simpleString()}, {PIECE}")


def _shingle_set(words: str) -> Column:
    """The distinct shingle hashes of a piece, whose words are split once and not for each shingle."""
    return bind(F.split(words, " "), lambda w: F.array_distinct(shingle_hashes(w, SHINGLE)))


def _sketch(shingles: str) -> list[Column]:
    """``size`` of a shingle set, and 128 bits that each say whether an odd number of its shingles fall there.

    A shingle that only one of two sets has changes a single bit, so the sets
    differ in at least as many shingles as their sketches do in bits.
    """

    def odd(half: int) -> Column:
        here = F.filter(shingles, lambda h: h.bitwiseAND(64) == 64 * half)
        one, none = (F.lit(n).cast("bigint") for n in (1, 0))
        return F.aggregate(here, none, lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))))

    return [F.size(shingles).alias("size"), odd(0).alias("low"), odd(1).alias("high")]


def _may_be_similar() -> Column:
    """Whether two pieces, a and b, can have a Jaccard similarity of ``SIMILARITY`` by their sketches; it never rules out a similar pair."""
    bits = sum(F.bit_count(F.col(f"a_{half}").bitwiseXOR(F.col(f"b_{half}"))) for half in ("low", "high"))
    differ = F.greatest(bits, F.abs(F.col("a_size") - F.col("b_size")))
    return differ * (1 + SIMILARITY) <= (1 - SIMILARITY) * (F.col("a_size") + F.col("b_size")) + 1e-6


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with ``similar``: whether the pieces' shingle sets have a Jaccard similarity of ``SIMILARITY``."""
    a, b = (shingles.select(F.col("piece").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    similar = both >= SIMILARITY * (F.size("a_set") + F.size("b_set") - both)
    return pairs.join(a, "a").join(b, "b").select(*pairs.columns, similar.alias("similar"))


def _crowded(members: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """The distinct rows of ``members`` (piece, ``key``) whose ``key`` several pieces have."""
    crowded = members.groupBy(key).agg(F.min("piece").alias("least"), F.max("piece").alias("most")).where("least < most")
    keys = scratch.write(crowded.select(key), f"crowded-{key}s")
    found = scratch.write(members.join(keys, key).distinct(), f"{key}-members")
    scratch.remove(keys)
    return found


def _bands(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """(piece, band) for each two marks that a piece shares with the same other one."""
    marked = _crowded(pieces.select("piece", F.explode("marks").alias("mark")), "mark", scratch)
    marks = marked.groupBy("piece").agg(F.array_sort(F.collect_set("mark")).alias("marks"))
    # A piece that repeats one shingle has a single mark, which makes a band of its own.
    after = F.transform("marks", lambda m, k: F.transform(F.slice("marks", k + 2, F.size("marks")), lambda n: F.xxhash64(m, n)))
    single = pieces.where(F.size("marks") == 1).select("piece", F.xxhash64(F.get("marks", F.lit(0))).alias("band"))
    bands = _crowded(marks.select("piece", F.explode(F.flatten(after)).alias("band")).unionByName(single), "band", scratch)
    scratch.remove(marked)
    return bands


def _links(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, b) for similar pieces of different wording; all pairs of similar pieces are joined by them, if not directly."""
    banded = _bands(pieces, scratch)
    wanted = scratch.write(banded.select("piece").distinct(), "band-pieces")
    texts = pieces.join(wanted, "piece", "left_semi").groupBy("piece").agg(F.min("words").alias("words"))
    shingles = scratch.write(texts.select("piece", _shingle_set("words").alias("shingles")), "band-shingles")
    scratch.remove(wanted)
    # Flipping the bits of its band gives each band an order of its own, so a piece meets other leaders elsewhere.
    leader = F.min(F.col("a").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band"))
    members, found = banded.withColumnRenamed("piece", "a"), []
    for _ in range(LEADERS):
        pairs = members.join(members.groupBy("band").agg(leader.alias("b")), "band").where("a != b")
        pairs = scratch.write(pairs, "band-pairs")
        compared = scratch.write(_similar(pairs.select("a", "b").distinct(), shingles), "compared")
        found.append(compared.where("similar").select("a", "b"))
        members = pairs.join(compared.where("not similar"), ["a", "b"], "left_semi").select("a", "band")
    links = reduce(DataFrame.unionByName, found)
    roots = connected_components(links, "a", "b", scratch).withColumnRenamed("node", "piece")
    placed = banded.join(roots, "piece", "left").withColumn("component", F.coalesce("component", "piece"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    placed = placed.join(mixed.select("band"), "band", "left_semi").join(shingles.select("piece", *_sketch("shingles")), "piece")
    placed = scratch.write(placed.withColumnRenamed("component", "root"), "mixed-bands")
    a, b = (placed.select("band", F.col("piece").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("root", "size", "low", "high")]) for side in "ab")
    rest = a.join(b, "band").where("a_root < b_root").where(_may_be_similar())
    rest = scratch.write(rest.select("a", "b").distinct(), "other-pairs")
    return links.unionByName(_similar(rest, shingles).where("similar").select("a", "b"))


def merge_finds(finds: pa.ListArray) -> list[list[dict]]:
    """The finds of each document, with those that overlap or touch and have the same first document as one.

    A long repeat has a find for each of its words, so this leaves few of them.
    """
    found = finds.flatten()
    if not len(found):
        return [[] for _ in finds]
    start, end = (found.field(name).to_numpy() for name in ("first_word", "end_word"))
    first = found.field("first_doc").dictionary_encode()
    row, code = np.repeat(np.arange(len(finds)), finds.value_lengths().to_numpy()), first.indices.to_numpy()
    order = np.lexsort((start, code, row))
    row, code, start, end = row[order], code[order], start[order], end[order]
    apart = (row[1:] != row[:-1]) | (code[1:] != code[:-1]) | (start[1:] > end[:-1])
    heads = np.append(0, np.flatnonzero(apart) + 1)
    names = first.dictionary.to_pylist()
    merged: list[list[dict]] = [[] for _ in finds]
    for r, a, b, c in zip(row[heads].tolist(), start[heads].tolist(), np.maximum.reduceat(end, heads).tolist(), code[heads].tolist(), strict=True):
        merged[r].append({"first_word": a, "end_word": b, "first_doc": names[c]})
    return merged


def join_finds(own: object, finds: list[dict], min_words: int) -> list[tuple]:
    """(first word, end, first document, removed) for the passages that a document's repeated runs and pieces form.

    Finds join where no word lies between them and the decision is the same. A
    word in any find that is to be removed is removed. ``min_words`` holds for
    shared words in a row, whatever is decided about them.
    """
    removed: list[list] = []
    kept: list[list] = []
    for find in sorted(finds, key=lambda f: f["first_word"]):
        spans = removed if find["first_doc"] < own else kept
        if spans and find["first_word"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], find["end_word"])
            spans[-1][2] = min(spans[-1][2], find["first_doc"])
        else:
            spans.append([find["first_word"], find["end_word"], find["first_doc"]])
    parts = [(*span, True) for span in removed]
    at = 0
    for start, end, first in kept:
        while at < len(removed) and removed[at][1] <= start:
            at += 1
        k = at
        while k < len(removed) and removed[k][0] < end:
            if start < removed[k][0]:
                parts.append((start, removed[k][0], first, False))
            start = removed[k][1]
            k += 1
        if start < end:
            parts.append((start, end, first, False))
    passages, row = [], []
    for part in sorted(parts, key=lambda p: p[0]):
        if row and part[0] > row[-1][1]:
            passages += row if row[-1][1] - row[0][0] >= min_words else []
            row = []
        row.append(part)
    return passages + (row if row and row[-1][1] - row[0][0] >= min_words else [])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 30) -> DataFrame:
    """(``id_col``, first_word, end_word, n_words, first_doc, removed) for passages found in several documents.

    Positions count words separated by ASCII white space. ``first_doc`` is the
    smallest id of a document with the passage or a part of it; in all others it
    is to be ``removed``. Where a document is the first with only a part of its
    shared words, that part is a passage of its own, however short. Fewer than
    ``min_words`` shared words in a row, repeats within one document and null or
    empty texts are not reported. Rows that repeat an id count as one document,
    and rows with a null id are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull())
    pieces = scratch.write(_pieces(docs, id_col, text), "pieces")
    roots = connected_components(_links(pieces, scratch), "a", "b", scratch).withColumnRenamed("node", "piece")
    placed = pieces.select(id_col, "first_word", "end_word", "piece").join(roots, "piece", "left")
    placed = placed.withColumn("component", F.coalesce("component", "piece")).drop("piece")
    classes = placed.groupBy("component").agg(F.min(id_col).alias("first_doc"), F.max(id_col).alias("last_doc"))
    # Few pieces are shared, so their classes are written first and the other pieces need not be shuffled to meet them.
    classes = scratch.write(classes.where("first_doc < last_doc").drop("last_doc"), "classes")
    near = scratch.write(placed.join(classes, "component").select(id_col, "first_word", "end_word", "first_doc"), "near-copies")
    scratch.remove(pieces)
    found = near.unionByName(_repeated_runs(docs, id_col, text, min_words, scratch))
    finds = found.groupBy(id_col).agg(F.collect_list(F.struct("first_word", "end_word", "first_doc")).alias("finds"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            rows = [(own, *p) for own, f in zip(ids.to_pylist(), merge_finds(batch.column(1)), strict=True) for p in join_finds(own, f, min_words)]
            own, start, end, first, removed = zip(*rows, strict=True) if rows else [[]] * 5
            columns = [pa.array(own, ids.type), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(first, ids.type), pa.array(removed, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "first_word", "end_word", "first_doc", "removed"])

    kind = finds.schema[0].dataType.simpleString()
    whole = finds.mapInArrow(join, f"`{id_col}` {kind}, first_word bigint, end_word bigint, first_doc {kind}, removed boolean")
    size = F.col("end_word") - F.col("first_word")
    return scratch.finish(whole.select(id_col, "first_word", "end_word", size.alias("n_words"), "first_doc", "removed"), "passages")
