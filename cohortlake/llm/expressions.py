"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def as_columns(value: Column) -> Column:
    """The fields of a struct as columns of a select, from one evaluation.

    Selecting ``value.*`` would repeat the expression for each field once the
    optimiser merges the projections.
    """
    return F.inline(F.array(value))


def constant_array(values: Iterable, kind: str) -> Column:
    """A literal array of numbers; its plan holds one value, whatever its length."""
    text = ",".join(map(repr, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast(f"array<{kind}>")


def space_separated(text: Column) -> Column:
    """The words of a text, separated by ASCII white space; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return bind(trimmed, lambda t: F.filter(F.split(t, "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))


def shingle_hashes(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words; none when there are fewer words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))
