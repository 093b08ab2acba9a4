"""Participants grouped by the set of visits they came to.

Many questions ask only which visits participants have in common, not who they
are. Participants with equal visits then count as one row with a weight, which
is far fewer rows than there are links, and no participant number is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.numbering import materialize

# Lists that travel to all tasks at a time, and how many of them the visit sets of one step may meet.
LISTS_A_SLICE = 50_000
MATCHES_A_STEP = 1 << 20
# Sets and lists of up to so many visits are counted by their parts; each further visit doubles these.
SHORT = 12
PARTS_A_STEP = 1 << 18


def visit_sets(whowhen: DataFrame, who: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(visits, participants): each distinct set of visits, ascending, and how many participants came to exactly these.

    ``by`` names columns of ``who`` that tell participants with equal visits apart.

    Takes raw links and participants, matched by code. The visits of a code are
    reduced to a set before they meet the participants, so neither a repeated link
    nor a hot code makes more rows. Each row of a repeated participant counts.
    """
    visits = whowhen.where("PARTICIPANT_ID is not null and VARIANT_ID is not null").groupBy("PARTICIPANT_ID")
    visits = visits.agg(F.array_sort(F.collect_set("VARIANT_ID")).alias("visits"))
    people = who.where("PARTICIPANT_ID is not null").groupBy("PARTICIPANT_ID", *by).agg(F.count(F.lit(1)).alias("people"))
    return visits.join(people, "PARTICIPANT_ID").groupBy("visits", *by).agg(F.sum("people").alias("participants"))


def count_pairs(sets: DataFrame) -> DataFrame:
    """(variant_a, variant_b, participant_count): participants who came to both of two visits, for pairs that have any.

    Pairs are formed once for each distinct set of visits, and weights are added up.
    """
    after = F.transform("visits", lambda a, k: F.transform(F.slice("visits", k + 2, F.size("visits")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = sets.select(F.explode(F.flatten(after)).alias("pair"), "participants")
    counts = pairs.groupBy("pair").agg(F.sum("participants").alias("participant_count"))
    return counts.select(F.col("pair.a").alias("variant_a"), F.col("pair.b").alias("variant_b"), "participant_count")


def _count_slice(sets: DataFrame, wanted: pa.Table) -> DataFrame:
    """(place, some, every) for the rows of ``wanted`` that any set meets.

    Each visit leads to the lists that hold it, so a set only meets lists with which it shares a visit.
    """
    lists = wanted["lists"].combine_chunks()
    counts, sizes = (one.value_lengths().to_numpy(zero_copy_only=False) for one in (lists, lists.flatten()))
    entries = lists.flatten().flatten().to_numpy(zero_copy_only=False)
    visits, firsts = np.unique(np.sort(entries), return_index=True)
    holders = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(entries, kind="stable")]
    shared = sets.sparkSession.sparkContext.broadcast((visits, np.append(firsts, len(entries)), holders, np.repeat(np.arange(len(counts)), counts), counts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits, firsts, holders, row_of, counts = shared.value
        totals = np.zeros((2, len(counts)), dtype=np.int64)
        for batch in batches:
            own, weights = batch.column(0).flatten().to_numpy(), batch.column(1).to_numpy()
            ends = batch.column(0).value_lengths().to_numpy().cumsum()
            place = np.minimum(np.searchsorted(visits, own), len(visits) - 1)
            found = np.where(visits[place] == own, firsts[place + 1] - firsts[place], 0)
            upto = np.append(0, np.cumsum(found))
            one = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            first = start = 0
            while first < len(ends):  # whole sets that meet about MATCHES_A_STEP lists
                last = max(first + 1, int(np.searchsorted(upto[ends], upto[start] + MATCHES_A_STEP, side="right")))
                part = slice(start, ends[last - 1])
                entry = np.arange(upto[part.stop] - upto[start]) + np.repeat(firsts[place[part]] - upto[part] + upto[start], found[part])
                met = np.unique(np.repeat(one[part], found[part]) * len(row_of) + holders[entry])
                pairs, n = np.unique(met // len(row_of) * len(counts) + row_of[met % len(row_of)], return_counts=True)
                by, row = np.divmod(pairs, len(counts))
                np.add.at(totals[0], row, weights[by])
                np.add.at(totals[1], row, weights[by] * (n == counts[row]))
                first, start = last, part.stop
        some = np.flatnonzero(totals[0])
        yield pa.record_batch({"place": pa.array(some), "some": pa.array(totals[0, some]), "every": pa.array(totals[1, some])})

    return sets.select("visits", "participants").mapInArrow(count, "place bigint, some bigint, every bigint")


def _compare(sets: DataFrame, wanted: DataFrame, key: str, lists_a_slice: int) -> list[DataFrame]:
    """(``key``, some, every) by comparing each visit set with the lists that share a visit with it.

    The lists travel, in slices of about ``lists_a_slice``, and participants are
    never joined with them.
    """
    total = wanted.agg(F.sum(F.size("lists"))).first()[0] or 0
    if not total or sets.isEmpty():
        return []
    slices = -(-total // lists_a_slice)
    found = []
    for k in range(slices):
        rows = materialize(wanted.where(F.pmod(F.xxhash64(key), F.lit(slices)) == k).coalesce(1).withColumn("place", F.monotonically_increasing_id()), "wanted-slice")
        lists = rows.orderBy("place").toArrow()
        if len(lists) and len(lists["lists"].combine_chunks().flatten().flatten()):
            counts = _count_slice(sets, lists).groupBy("place").agg(F.sum("some").alias("some"), F.sum("every").alias("every"))
            found.append(rows.join(counts, "place").select(key, "some", "every"))
    return found


def _parts(sets: DataFrame) -> DataFrame:
    """(part, n): every part of the short visit sets, and how many participants came to all of its visits.

    A part is written as the bytes of its ascending visits, which group faster than arrays.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                rows = batch.filter(pa.array(sizes == size))
                visits = rows.column(0).flatten().to_numpy().reshape(-1, size)
                step = max(1, PARTS_A_STEP >> int(size))
                for at in range(0, len(visits), step):
                    for k in range(1, size + 1):
                        chosen = visits[at : at + step, list(combinations(range(size), k))]
                        n = np.repeat(rows.column(1).to_numpy()[at : at + step], chosen.shape[1])
                        part = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * k), len(n), [None, pa.py_buffer(chosen.tobytes())])
                        yield pa.record_batch({"part": part.cast(pa.binary()), "n": pa.array(n)})

    parts = sets.select("visits", "participants").mapInArrow(split, "part binary, n bigint")
    return parts.groupBy("part").agg(F.sum("n").alias("n"))


def _wanted_parts(wanted: DataFrame, key: str) -> DataFrame:
    """(``key``, part, some, every) for the parts whose participants add up to those of each row.

    ``some`` and ``every`` say how often a part's participants count, by inclusion and exclusion.
    """

    def signs(size: int, lists: tuple[int, ...]) -> list[tuple[tuple[int, ...], int, int]]:
        """(places, some, every) for the parts of ``size`` visits; ``lists`` are bit masks of these."""
        came = np.arange(1 << size)
        met = np.array([came & one != 0 for one in lists])
        counts = np.array([met.any(axis=0), met.all(axis=0)], dtype=np.int64)
        for k in range(size):
            halves = counts.reshape(2, -1, 2, 1 << k)
            halves[:, :, 1] -= halves[:, :, 0]
        return [(tuple(k for k in range(size) if part >> k & 1), *counts[:, part].tolist()) for part in np.flatnonzero(counts.any(axis=0)).tolist()]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cache(signs)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                found = []
                for row, lists in enumerate(rows.column(1).to_pylist()):
                    visits = sorted({v for one in lists for v in one})
                    masks = {sum(1 << visits.index(v) for v in set(one)) for one in lists}
                    found += [(row, np.array([visits[k] for k in places], dtype=np.int64).tobytes(), some, every) for places, some, every in known(len(visits), tuple(sorted(masks)))]
                row, part, some, every = zip(*found, strict=True) if found else [[]] * 4
                columns = [rows.column(0).take(pa.array(row, pa.int64())), pa.array(part, pa.binary()), pa.array(some, pa.int64()), pa.array(every, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "part", "some", "every"])

    kind = wanted.schema[key].dataType.simpleString()
    # Rows are small but take long, so they are spread over as many tasks as a shuffle has.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.select(key, "lists").repartition(tasks, key).mapInArrow(spread, f"`{key}` {kind}, part binary, some bigint, every bigint")


def count_matches(sets: DataFrame, wanted: DataFrame, key: str, lists_a_slice: int = LISTS_A_SLICE) -> DataFrame:
    """(``key``, some, every): participants who came to a visit of at least one, and of each, of a row's ``lists``.

    ``wanted`` has a unique ``key`` and ``lists``, an array of at least one list
    of visits. Participants are counted once for each part of their visits. Sums
    and differences of these counts answer every row, so sets are not compared
    with lists and the work grows with their number, not its square. Only sets or
    rows of more than ``SHORT`` visits have too many parts and are compared.
    Rows that nobody meets are left out.
    """
    sets, wanted = materialize(sets, "visit-sets"), materialize(wanted.select(key, "lists"), "wanted-visits")
    few, many = F.size("visits") <= SHORT, F.size(F.array_distinct(F.flatten("lists"))) > SHORT
    parts = _wanted_parts(wanted.where(~many), key).join(_parts(sets.where(few)), "part")
    found = [parts.select(key, (F.col("some") * F.col("n")).alias("some"), (F.col("every") * F.col("n")).alias("every"))]
    found += _compare(sets.where(~few), wanted.where(~many), key, lists_a_slice) + _compare(sets, wanted.where(many), key, lists_a_slice)
    total = reduce(DataFrame.unionByName, found).groupBy(key).agg(F.sum("some").alias("some"), F.sum("every").alias("every"))
    return total.where("some > 0")
