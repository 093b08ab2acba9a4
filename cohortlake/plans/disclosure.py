"""Participant counts per visit type, gender and age band that do not give small groups away.

Hiding small counts is not enough: a hidden count can often be worked out from
its totals. The counts of a visit type form a network in which participants flow
from the total to genders, on to cells, and through age bands back to the total.
What flows into a node flows out of it. A hidden count can have another value if
some circle of hidden counts runs through it, along which one participant more,
or one less, changes no shown count and leaves none below 1.

All counts start hidden. Those of at least the minimum are then shown one by one,
totals first, wherever every small count keeps such a circle. Showing more only
takes freedom away, so none that stays hidden could be shown in the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("total", "gender", "age", "cell")
COUNT = "array<struct<level: string, gender_group: string, age_group_at_1a: bigint, participant_count: bigint>>"

Edge = tuple[object, object]


def reachable(start: object, end: object, hidden: dict[Edge, int], without: Edge) -> bool:
    """Whether one participant can move from ``start`` to ``end`` through hidden counts other than ``without``."""
    seen, waiting = {start}, [start]
    while waiting:
        node = waiting.pop()
        for (source, target), n in hidden.items():
            if (source, target) == without:
                continue
            # One more along the edge, or one less against it.
            step = target if source == node else source if target == node and n > 1 else None
            if step is not None and step not in seen:
                seen.add(step)
                waiting.append(step)
    return end in seen


def is_open(edge: Edge, hidden: dict[Edge, int]) -> bool:
    """Whether a hidden count can have another value."""
    source, target = edge
    return reachable(target, source, hidden, edge) or (hidden[edge] > 1 and reachable(source, target, hidden, edge))


def hide_counts(cells: Iterable[tuple[str | None, int | None, int]], minimum: int) -> list[tuple]:
    """(level, gender, age, count or None) for the counts of one visit type, from its (gender, age, count) cells."""
    edges: dict[Edge, int] = {}
    named: dict[Edge, tuple] = {}
    for gender, age, n in cells:
        into, out = ("gender", gender), ("age", age)
        for edge, name in (
            (("end", "start"), ("total", None, None)),
            (("start", into), ("gender", gender, None)),
            ((out, "end"), ("age", None, age)),
            ((into, out), ("cell", gender, age)),
        ):
            edges[edge] = edges.get(edge, 0) + n
            named[edge] = name
    small = [e for e, n in edges.items() if n < minimum]
    hidden = dict(edges)
    for edge in sorted(edges, key=lambda e: (LEVELS.index(named[e][0]), -edges[e], repr(named[e]))):
        if edges[edge] >= minimum:
            count = hidden.pop(edge)
            if not all(is_open(e, hidden) for e in small):
                hidden[edge] = count
    return [(*named[e], None if e in hidden else n) for e, n in edges.items()]


def safe_visit_counts(sets: DataFrame, minimum: int = 10) -> DataFrame:
    """(variant_id, level, gender_group, age_group_at_1a, participant_count) with protected counts null.

    ``sets`` are visit sets by gender and first age band. Levels are 'cell',
    'gender', 'age' and 'total'; a null gender or age is a group of its own. Only
    the cells of one visit type, a few dozen, are handled together.
    """
    cells = sets.select(F.explode("visits").alias("variant_id"), "GENDER", "AGE_GROUP_AT1A", "participants")
    cells = cells.groupBy("variant_id", "GENDER", "AGE_GROUP_AT1A").agg(F.sum("participants").alias("n"))
    hide = F.udf(lambda rows: hide_counts(rows, minimum), COUNT)
    counts = cells.groupBy("variant_id").agg(F.array_sort(F.collect_list(F.struct("GENDER", "AGE_GROUP_AT1A", "n"))).alias("cells"))
    return counts.select("variant_id", F.explode(hide("cells")).alias("count")).select("variant_id", "count.*")
