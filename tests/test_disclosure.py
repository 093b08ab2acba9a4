"""Protected counts against a search for all values that fit what is shown."""

from __future__ import annotations

import random
from itertools import product

from cohortlake.plans.disclosure import hide_counts


def fitting_values(rows: list[tuple], counts: dict[tuple, int], most: int) -> dict[tuple, set[int]]:
    """The values that each hidden count can have, over all tables that agree with the shown counts."""
    cells = [k for k in counts if k[0] == "cell"]
    shown = {r[:3]: r[3] for r in rows if r[3] is not None}
    possible: dict[tuple, set[int]] = {k: set() for k in counts if k not in shown}
    for values in product(*[[shown[c]] if c in shown else range(1, most) for c in cells]):
        table = dict(zip(cells, values, strict=True))
        for (_, gender, age), n in list(table.items()):
            for key in (("total", None, None), ("gender", gender, None), ("age", None, age)):
                table[key] = table.get(key, 0) + n
        if all(table[k] == n for k, n in shown.items()):
            for k in possible:
                possible[k].add(table[k])
    return possible


def test_small_counts_cannot_be_solved_for_and_nothing_is_hidden_in_vain():
    pick = random.Random(4)
    for _ in range(60):
        cells = [(g, a, pick.choice([1, 1, 2, 3, 4, 5])) for g, a in product(["1", "2", None][: pick.randint(1, 3)], [1, 2]) if pick.random() < 0.9]
        if not cells:
            continue
        rows = hide_counts(cells, 3)
        counts = {r[:3]: r[3] for r in hide_counts(cells, 0)}
        assert None not in counts.values() and len(rows) == len(counts)
        small = {k for k, n in counts.items() if n < 3}
        hidden = {r[:3] for r in rows if r[3] is None}
        assert small <= hidden
        assert all(len(v) > 1 for k, v in fitting_values(rows, counts, 8).items() if k in small)
        for extra in hidden - small:
            more = [(*r[:3], counts[extra] if r[:3] == extra else r[3]) for r in rows]
            assert any(len(v) < 2 for k, v in fitting_values(more, counts, 8).items() if k in small)


def test_nothing_is_hidden_without_small_counts():
    assert all(r[3] is not None for r in hide_counts([("1", 1, 10), ("2", 1, 12), ("2", 2, 99)], 10))
