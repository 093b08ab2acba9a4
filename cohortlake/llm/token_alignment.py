"""How the tokens of two tokenisers lie over each other in the same texts.

Both tokenisations of a batch are laid end to end, so one byte offset says where
any token ends. Pointers to an A and a B token start at every document and
advance in lockstep: one NumPy step handles all documents at once, records the
pair of tokens under each document's pointers, notes a cut where both end
together, and moves on whichever token ends first. Finished documents leave the
state vectors. Long documents take part with several pointers, one for each run
of ``LANE`` tokens, so that no document runs on alone.

Links are then counted over the whole corpus for each pair of token ids. Texts
stay where they are for that: a task counts the pairs of a batch first, and the
sums come back to all tasks in slices of at most ``SLICE`` pairs.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.scratch import Scratch

# The two tokenisers' files, and the pattern that splits texts for the byte-level one.
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LANE = 128
SLICE = 4_000_000
# Texts are aligned, and links counted, in parts of about this many bytes, which bounds a task's memory.
PART_BYTES = 1 << 18
# A chunk takes some 400 bytes in each worker process, and rare ones hardly come back.
CACHED_CHUNKS = 80_000
# No token of either tokeniser joins the sides of a single space, which goes to the right.
CHUNK_ENDS = re.compile(r"(?<=\S) (?=\S)")


class TokenizerPair:
    """Token ids of texts by a byte-level tokeniser (A) and one of pieces with byte fallback (B).

    Texts are cut at single spaces between words, where neither tokeniser joins
    anything, and each distinct chunk is tokenised once.
    """

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=pieces)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._b_bytes = [self._piece(i) for i in range(self._b.get_piece_size())]
        self.b_lengths = np.array([len(piece) for piece in self._b_bytes])
        self._known: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece(self, number: int) -> bytes:
        name = self._b.id_to_piece(number)
        if self._b.is_byte(number):
            return bytes([int(name[3:5], 16)])
        return b"" if self._b.is_control(number) or self._b.is_unknown(number) else name.replace("▁", " ").encode()

    def _byte_level(self, chunks: list[str]) -> Iterator[bytes]:
        """The A ids of chunks that neither start nor end with white space, all tokenised as one text."""
        ids = np.array(self._a.encode_ordinary(" " + " ".join(chunks)), dtype="<u4")
        ends = np.cumsum([len(c.encode()) + 1 for c in chunks])
        stops = np.searchsorted(np.cumsum(self.a_lengths[ids]), ends) + 1
        found = ids.tobytes()
        return (found[4 * a : 4 * b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True))

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if not c[0].isspace() and not c[-1].isspace()]
        a = dict(zip(plain, self._byte_level(plain), strict=True)) if plain else {}
        for chunk, b in zip(chunks, self._b.encode(chunks, num_threads=1), strict=True):
            if chunk not in a:
                a[chunk] = np.array(self._a.encode_ordinary(" " + chunk), dtype="<u4").tobytes()
            exact = b"".join([self._b_bytes[i] for i in b]) == b" " + chunk.encode()
            self._known[chunk] = (a[chunk], struct.pack(f"<{len(b)}I", *b)) if exact else None

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """The A and B ids of each text, as little-endian 32-bit numbers; none where the tokens do not spell the text."""
        chunks = [CHUNK_ENDS.split(t) if t else [] for t in texts]
        new = {c for found in chunks for c in found if c not in self._known}
        if len(self._known) + len(new) > CACHED_CHUNKS:
            # The chunks of these texts are needed now, and the common ones among them later too.
            self._known = {c: self._known[c] for found in chunks for c in found if c in self._known}
        if new:
            self._learn(list(new))
        pairs = []
        for found in chunks:
            known = [self._known[c] for c in found]
            pairs.append((b"", b"") if None in known or not known else tuple(map(b"".join, zip(*known, strict=True))))
        return pairs


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """One pair for each worker process, so that tasks share what it has learnt."""
    return TokenizerPair(byte_level, pieces)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, a_cuts, b_cuts): all pairs of overlapping tokens in text order, and whether a cut follows each token.

    ``a_ends`` and ``b_ends`` are the byte offsets where tokens end, over all
    documents laid end to end; ``a_counts`` is each document's number of A tokens.
    """
    stops = np.cumsum(a_counts)
    lanes = -(-a_counts // LANE)
    within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(stops - a_counts, lanes) + within * LANE
    stop = np.minimum(a + LANE, np.repeat(stops, lanes))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    lane = np.arange(len(a))
    steps = np.zeros(len(a), dtype=np.int64)
    a_cuts, b_cuts = np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    seen = []
    while len(a):
        seen.append((lane, a, b))
        steps[lane] += 1
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        a_cuts[a[both]] = True
        b_cuts[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            lane, a, b, stop = lane[going], a[going], b[going], stop[going]
    starts = np.cumsum(steps) - steps
    linked = np.empty((2, steps.sum()), dtype=np.int64)
    for step, (lane, a, b) in enumerate(seen):
        linked[:, starts[lane] + step] = a, b
    return linked[0], linked[1], a_cuts, b_cuts


@lru_cache(maxsize=4)
def decimal_digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``count`` as right-aligned digits with room for a mark, and which places they use."""
    powers = 10 ** np.arange(len(str(count - 1)) - 1, -1, -1)
    numbers = np.arange(count)[:, None]
    digits = np.append(numbers // powers % 10 + ord("0"), numbers * 0, axis=1).astype(np.uint8)
    return digits, np.append((numbers >= powers) | (powers == 1), numbers >= 0, axis=1)


def groups_text(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups between cuts as text, ``a1,a2|b1;a3|b2;``, and for each A and B token the length of its part."""
    a_group, b_group = (np.cumsum(cuts) - cuts for cuts in (a_cuts, b_cuts))
    sizes = [np.bincount(g, minlength=int(a_cuts.sum())) for g in (a_group, b_group)]
    a_place = np.arange(len(a)) + (np.cumsum(sizes[1]) - sizes[1])[a_group]
    b_place = np.arange(len(b)) + np.cumsum(sizes[0])[b_group]
    ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
    ids[a_place], ids[b_place] = a, b
    marks[a_place[a_cuts]], marks[b_place[b_cuts]] = ord("|"), ord(";")
    digits, used = decimal_digits(int(ids.max(initial=0)) + 1)
    text = digits[ids]
    text[:, -1] = marks
    lengths = used.sum(axis=1)
    return text[used[ids]], lengths[a], lengths[b]


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``PART_BYTES``, each of at least one row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PART_BYTES, side="right")))
        yield texts.slice(start, end - start)
        start = end


def align_texts(texts: list[str | None], pair: TokenizerPair) -> dict[str, np.ndarray | list]:
    """The columns of ``align_tokens`` for some texts."""
    ids = pair.encode(texts)
    a, b = (np.frombuffer(b"".join([found[side] for found in ids]), dtype="<u4").astype(np.int64) for side in (0, 1))
    a_counts, b_counts = (np.array([len(found[side]) // 4 for found in ids], dtype=np.int64) for side in (0, 1))
    a_link, b_link, a_cuts, b_cuts = lockstep(np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b]), a_counts)
    letters, a_letters, b_letters = groups_text(a, b, a_cuts, b_cuts)

    def upto(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))[ends]

    a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
    text_ends = upto(a_letters, a_ends) + upto(b_letters, b_ends)
    link_ends = np.searchsorted(a_link, a_ends)
    text, links = letters.tobytes(), ((a[a_link] << 32) | b[b_link]).tobytes()
    return {
        "n_a": a_counts,
        "n_b": b_counts,
        "n_groups": np.diff(upto(a_cuts, a_ends), prepend=0),
        "n_links": np.diff(link_ends, prepend=0),
        "groups": [text[s : max(s, e - 1)].decode() for s, e in zip([0, *text_ends[:-1].tolist()], text_ends.tolist(), strict=True)],
        "links": [links[8 * s : 8 * e] for s, e in zip([0, *link_ends[:-1].tolist()], link_ends.tolist(), strict=True)],
    }


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_col``, n_a, n_b, n_groups, n_links, groups, links) for every document.

    A encodes a space and the text, B the text, to which it adds the space; the
    names of special tokens inside texts are plain text. Cuts at bytes where both
    end a token divide them into ``groups``, written ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds each pair of tokens whose bytes overlap, in text order, as
    little-endian 64-bit numbers with the A id in the upper half.

    Null and empty texts, and those that tokens of either side don't spell byte
    for byte, have no tokens. ``byte_level`` and ``pieces`` are paths that every
    executor can open. Repeated rows are documents of their own.
    """
    slim = docs.select(F.col(id_col), F.col(text).cast("string").alias("content"))
    schema = f"`{id_col}` {slim.schema[0].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in batches:
            start = 0
            for part in _parts(batch.column(1)):
                columns = align_texts(part.to_pylist(), pair)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), *map(pa.array, columns.values())], names=[id_col, *columns])
                start += len(part)

    return slim.mapInArrow(align, schema)


def count_batch(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in a batch of links, and how many links hold each; only a part of the links is copied at a time."""
    found = [np.unique(np.frombuffer(b"".join(part.to_pylist()), dtype="<i8"), return_counts=True) for part in _parts(links)]
    if not found:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    totals = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(totals, place, np.concatenate([n for _, n in found]))
    return pairs, totals


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many links of all documents hold each pair of ids, and whether its B id has no more frequent one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = count_batch(batch.column(0))
            yield pa.record_batch({"pair": pairs, "n": n})

    totals = aligned.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    totals = totals.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _document_sums(slim: DataFrame, counts: pa.Table) -> DataFrame:
    """(row, n_best, count_sum) over the links of each row whose pairs are in ``counts``."""
    counts = counts.sort_by("pair")
    known = slim.sparkSession.sparkContext.broadcast([counts[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = part.column(1).to_pylist()
                links = np.frombuffer(b"".join(found), dtype="<i8")
                place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                here = pairs[place] == links
                ends = np.cumsum([len(f) // 8 for f in found])
                sums = [np.diff(np.append(0, np.cumsum(here * value[place], dtype=np.int64))[ends], prepend=0) for value in (best, n)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, sums)], names=["row", "n_best", "count_sum"])

    return slim.mapInArrow(look_up, "row bigint, n_best bigint, count_sum bigint")


def count_links(aligned: DataFrame, pairs_a_slice: int = SLICE) -> DataFrame:
    """``aligned``, as ``align_tokens`` gives it, with n_best and count_sum in place of ``links``.

    A link's count is the number of links in all documents with the same two ids.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is how many
    of them join a B id to the A id, or one of those, that it is linked to most.
    """
    scratch = Scratch(aligned.sparkSession)
    # The numbers are fixed once written.
    aligned = scratch.write(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    pairs = scratch.write(_count_pairs(aligned), "token-pairs")
    slices = max(1, -(-pairs.count() // pairs_a_slice))
    sums = []
    for k in range(slices):
        counts = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow()
        if len(counts):
            sums.append(_document_sums(aligned.select("row", "links"), counts))
    if not sums:
        return aligned.drop("row", "links").withColumns({c: F.lit(0).cast("bigint") for c in ("n_best", "count_sum")})
    totals = reduce(DataFrame.unionByName, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(totals, "row").drop("row")
