"""Documents as token sequences of bounded length, by hierarchical best-fit packing.

Each task tokenises its documents and packs their pieces best-fit, largest
first, into bins of one sequence each. Bins that end nearly full are done. The
others become items of the next round: those of neighbouring tasks are packed
best-fit again, and so on up a tree, until a single group is left. Only fills
travel between rounds; tokens are written once and never move.

After best-fit, at most one bin of a group is half empty or more, so a group
passes on that bin and the few roomiest others, which is all that its
neighbours' small bins can use. The work of a group therefore stays bounded.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.scratch import Scratch

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_BYTES = 4
# Punctuation that always ends a run of letters or digits and starts a token of its own.
CLOSERS = '.,!?;:%$#&*|()"-'
CACHED_WORDS = 800_000
# How many texts are split into words, and have their new words tokenised, together.
TEXTS_A_STEP = 10_000
# How many texts get their ids, and new words are tokenised, in one go.
TEXTS_A_PART = 500
WORDS_A_TEXT = 500
# Letters that a tokeniser's normalisation leaves as they are.
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
# Groups merged into one at each level of the tree, and the fill from which a bin counts as full.
FANOUT = 8
FULL = 0.99
BIN_BITS = 33
MERGED = "task bigint, fill bigint, members array<struct<bin: bigint, shift: bigint>>, open boolean"


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Token ids of texts, tokenising each distinct word once.

    For byte-level tokenisers that drop white space, never join words across it
    and only merge what is inside a word of small letters, such as the one this
    module names. Ids are little-endian unsigned 32-bit numbers. The cache is
    emptied when it reaches ``CACHED_WORDS`` entries.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self._tokenizer = Tokenizer.from_file(path)
        # Words of small letters need the merges alone, which takes less than half the time.
        self._merges = Tokenizer.from_file(path)
        self._merges.normalizer = None
        self._merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        ends = [i for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size() + 1, dtype=bool)
        self._ends_word[ends] = True
        self._words: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Tokenises new words, those of letters alone together in texts of ``WORDS_A_TEXT``."""
        small, letters = [], []
        for word in map(bytes.decode, words):
            if SMALL_LETTERS.fullmatch(word):
                small.append(word)
            elif word.isalpha():
                letters.append(word)
        for tokenizer, plain in ((self._merges, small), (self._tokenizer, letters)):
            parts = [plain[k : k + WORDS_A_TEXT] for k in range(0, len(plain), WORDS_A_TEXT)]
            for part, found in zip(parts, tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False), strict=True):
                ids = np.array(found.ids, dtype="<u4")
                stops = ((np.flatnonzero(self._ends_word[ids]) + 1) * TOKEN_BYTES).tolist()
                if len(stops) == len(part):
                    joined = ids.tobytes()
                    self._words.update((w.encode(), joined[a:b]) for w, a, b in zip(part, [0, *stops[:-1]], stops, strict=True))
        rest = [w for w in words if w not in self._words]
        for w, found in zip(rest, self._tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False), strict=True):
            self._words[w] = np.array(found.ids, dtype="<u4").tobytes()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words."""
        new = [word for word in words if word not in self._words]
        if len(self._words) + len(new) > CACHED_WORDS:
            self._words, new = {}, words
        self._learn(new)
        return [self._words[word] for word in words]

    def _chunk_ids(self, chunks: pa.Array) -> list[bytes]:
        """The ids of distinct chunks without white space, most of which are a word and what closes it."""
        stems = pc.ascii_rtrim(chunks, CLOSERS)
        # Splitting is safe after an ASCII letter or digit; anything else, and special tokens, stay whole.
        safe = pc.and_(pc.match_substring_regex(stems, "[0-9A-Za-z]$"), pc.invert(pc.match_substring(chunks, "<|")))
        words = pc.if_else(safe, pc.ascii_lower(stems), chunks).dictionary_encode()
        known = self._look_up(_as_bytes(words.dictionary))
        ids = [known[k] for k in words.indices.to_pylist()]
        sizes = pc.binary_length(stems).to_numpy()
        closed = np.flatnonzero(safe.to_numpy(zero_copy_only=False) & (sizes < pc.binary_length(chunks).to_numpy()))
        closers = [chunk[n:] for chunk, n in zip(_as_bytes(chunks.take(pa.array(closed))), sizes[closed].tolist(), strict=True)]
        distinct = list(set(closers))
        ends = dict(zip(distinct, self._look_up(distinct), strict=True))
        for k, closer in zip(closed.tolist(), closers, strict=True):
            ids[k] += ends[closer]
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts, whose distinct words are looked up once and tokenised together where new."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
        chunks = words.flatten().dictionary_encode()
        found = self._chunk_ids(chunks.dictionary)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // TOKEN_BYTES
        ids, starts = np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(sizes) - sizes
        numbers, stops, encoded = chunks.indices.to_numpy(), words.offsets.to_numpy(), []
        for at in range(0, len(texts), TEXTS_A_PART):
            bounds = stops[at : at + TEXTS_A_PART + 1]
            part = numbers[bounds[0] : bounds[-1]]
            ends = np.append(0, np.cumsum(sizes[part]))
            joined = ids[np.arange(ends[-1]) + np.repeat(starts[part] - ends[:-1], sizes[part])].tobytes()
            encoded += [joined[a:b] for a, b in pairwise((ends[bounds - bounds[0]] * TOKEN_BYTES).tolist())]
        return encoded


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokeniser for each worker process, so that tasks share the words it has learnt."""
    return WordTokenizer(path)


class Bins:
    """Open bins of one capacity; an item goes where it leaves the least room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: list[tuple[int, int]] = []  # (room, bin), sorted
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """The bin for an item, and its offset there."""
        at = bisect_left(self.open, (size, -1))
        if at < len(self.open):
            room, number = self.open.pop(at)
        else:
            room, number = self.capacity, self.count
            self.count += 1
        if room > size:
            insort(self.open, (room - size, number))
        return number, self.capacity - room


def _pieces(docs: DataFrame, id_col: str, text: str, tokenizer: str, end_token: int, capacity: int) -> DataFrame:
    """Pieces with their tokens, packed within each task."""
    stop = np.array([end_token], dtype="<u4").tobytes()
    step = capacity * TOKEN_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        bins = Bins(capacity)
        first = TaskContext.get().partitionId() << BIN_BITS
        for batch in batches:
            pieces = []
            for start in range(0, len(batch), TEXTS_A_STEP):
                texts = [content or b"" for content in batch.column(1).slice(start, TEXTS_A_STEP).to_pylist()]
                for row, found in enumerate(encoder.encode(texts), start):
                    ids = found + stop
                    pieces += [(row, n, ids[a : a + step]) for n, a in enumerate(range(0, len(ids), step))]
            pieces.sort(key=lambda p: -len(p[2]))
            lengths = [len(p[2]) // TOKEN_BYTES for p in pieces]
            places = [bins.place(n) for n in lengths]
            numbers = pa.array([p[1] for p in pieces], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([p[0] for p in pieces], pa.int64())),
                    numbers,
                    pa.array([p[1] * capacity for p in pieces], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([p[2] for p in pieces], pa.binary()),
                    pa.array([first + b for b, _ in places], pa.int64()),
                    pa.array([o for _, o in places], pa.int64()),
                ],
                names=names,
            )

    slim = docs.select(F.col(id_col), F.col(text).cast("binary").alias("content"))
    kind = slim.schema[0].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "tokens", "bin", "offset"]
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, tokens binary, bin bigint, offset bigint"
    return slim.mapInArrow(pack, schema)


def merge_bins(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Packs the bins of one group best-fit, largest first, and marks those that the next level may use."""
    group = group.sort_values("fill", ascending=False, kind="stable")
    bins = Bins(capacity)
    fills: list[int] = []
    members: list[list[dict]] = []
    for fill, inside in zip(group["fill"], group["members"], strict=True):
        number, offset = bins.place(int(fill))
        if number == len(fills):
            fills.append(0)
            members.append([])
        fills[number] += int(fill)
        members[number] += [{"bin": int(m["bin"]), "shift": int(m["shift"]) + offset} for m in inside]
    roomy = set(np.argsort(fills, kind="stable")[: FANOUT + 1].tolist())
    usable = [n in roomy and fill < FULL * capacity for n, fill in enumerate(fills)]
    return pd.DataFrame({"task": int(group["task"].min()), "fill": fills, "members": members, "open": usable})


def _merged(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """(bin, sequence_id, shift) for the bins that were not full after the first packing."""
    fills = pieces.groupBy("bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < FULL * capacity)
    alone = F.array(F.struct("bin", F.lit(0).cast("bigint").alias("shift")))
    level = scratch.write(fills.select(F.shiftright("bin", BIN_BITS).alias("task"), "fill", alone.alias("members"), F.lit(True).alias("open")), "bins")
    last = level.agg(F.max("task")).first()[0] or 0
    closed = []
    while True:
        groups = level.where("open").withColumn("task", F.floor(F.col("task") / FANOUT)).groupBy("task")
        level = scratch.write(groups.applyInPandas(lambda g: merge_bins(g, capacity), MERGED), "bins")
        last //= FANOUT
        closed.append(level if last == 0 else level.where("not open"))
        if last == 0:
            break
    done = closed[0]
    for more in closed[1:]:
        done = done.unionByName(more)
    inside = done.select(F.col("members")[0]["bin"].alias("sequence_id"), F.explode("members").alias("member"))
    return inside.select("member.bin", "sequence_id", "member.shift")


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_token: int = 1,
) -> DataFrame:
    """Every document as token pieces, placed in sequences of at most ``capacity`` tokens.

    Returns (``id_col``, piece, start, length, tokens, sequence_id, offset).
    ``tokens`` holds little-endian unsigned 32-bit ids, those of the text and
    then ``end_token``. Only documents longer than a sequence are cut, into full
    pieces and a rest. The pieces of a sequence lie side by side from offset 0.
    A null or empty text is its end token alone; repeated rows are packed each.
    ``tokenizer`` is the path of a tokeniser file that every executor can open.
    """
    scratch = Scratch(docs.sparkSession)
    pieces = scratch.write(_pieces(docs, id_col, text, tokenizer, end_token, capacity), "token-pieces")
    moved = _merged(pieces, capacity, scratch)
    placed = pieces.join(moved, "bin", "left")
    return placed.select(
        id_col,
        "piece",
        "start",
        "length",
        "tokens",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
