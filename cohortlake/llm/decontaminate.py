"""Benchmark passages in documents, by Wu-Manber search over words.

Every run of ``window`` words of a benchmark item is a search string. The
search reads a document at one position in about ``window`` words: a shift
table tells from the last two words there how far the next possible match is.
Only where the shift is zero are the search strings that end in these two words
compared. Short items are whole search strings of their own length, and each
length has tables of its own, so they do not shorten the steps of the others.

The benchmark is read in blocks of bounded size, each searched in all
documents, so a benchmark of any size fits the memory of a task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.scratch import Scratch

# ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLOCK_BYTES = 16 << 20
HITS = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def split_words(text: bytes | None) -> list[bytes]:
    return WORD.findall((text or b"").lower())


class PhraseTable:
    """The shift and suffix tables for search strings of one length, in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.endings: dict[tuple, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, phrase: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = phrase[end - self.block : end]
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.length))
        self.endings[phrase[-self.block :]][phrase].add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(end, items) of each occurrence, from left to right."""
        shifts, block, length = self.shifts, self.block, self.length
        skip = length - block + 1
        end, last = length, len(words)
        while end <= last:
            tail = tuple(words[end - block : end])
            shift = shifts.get(tail, skip)
            if shift:
                end += shift
                continue
            items = self.endings[tail].get(tuple(words[end - length : end]))
            if items:
                yield end, items
            end += 1


def phrase_tables(items: list[tuple[str, bytes]], window: int) -> list[PhraseTable]:
    """Tables for all ``window``-word runs of the items; an item with fewer words is one search string."""
    tables: dict[int, PhraseTable] = {}
    for name, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, PhraseTable(length)).add(tuple(words[start : start + length]), name)
    return list(tables.values())


def search(text: bytes | None, tables: list[PhraseTable]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, word spans inside occurrences (per table in order), and items found."""
    words = split_words(text)
    spans: list[tuple[int, int]] = []
    found: set[str] = set()
    for table in tables:
        for end, items in table.find(words):
            found |= items
            spans.append((end - table.length, end))
    return len(words), spans, found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of about ``most`` bytes, read one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    for name, content in rows.where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(content) > most:
            yield block
            block, size = [], 0
        block.append((name, bytes(content)))
        size += len(content)
    yield block


def _searcher(items: list[tuple[str, bytes]], window: int):
    @F.arrow_udf(HITS)
    def hits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = phrase_tables(shared.value, window)
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        for texts, earlier in batches:
            out = []
            for text, before in zip(texts, earlier, strict=True):
                n_words, spans, names = search(text.as_py(), tables)
                if old := before.as_py():
                    spans += [(s["start"], s["end"]) for s in old["spans"]]
                    names = names | set(old["items"])
                spans = [{"start": a, "end": b} for a, b in merge_spans(spans)]
                out.append({"n_words": n_words, "spans": spans, "items": sorted(names)})
            yield pa.array(out, kind)

    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(items)
    return hits


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` plus ``hits``: its number of words, the word spans inside benchmark passages, and the items found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A passage is any ``window`` consecutive words of an item, or
    all words of a shorter one. Null and empty texts have no words and no hits;
    items without words are never found, and repeated items count once. A
    column of ``docs`` named hits is replaced.
    """
    scratch = Scratch(docs.sparkSession)
    found = docs.withColumn("hits", F.lit(None).cast(HITS))
    for number, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        if number:
            found = scratch.write(found, "searched")
        found = found.withColumn("hits", _searcher(block, window)(F.col(text).cast("binary"), "hits"))
    return found


def hit_words(hits: str | Column = "hits") -> Column:
    """The number of words inside benchmark passages."""
    spans = (F.col(hits) if isinstance(hits, str) else hits)["spans"]
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(hits: str = "hits", least_percent: int = 5) -> Column:
    """Whether at least ``least_percent`` of a document's words, and at least one, lie in benchmark passages."""
    n = hit_words(hits)
    return (n > 0) & (n * 100 >= F.col(hits)["n_words"] * least_percent)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_percent: int = 5) -> DataFrame:
    """``docs`` without the contaminated documents; columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("searched"))
    found = find_passages(rows, benchmark, "searched")
    return found.where(~is_contaminated("hits", least_percent)).select("row.*")
