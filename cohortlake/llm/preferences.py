"""Preference pairs as one prompt and two completions.

A pair holds two conversations that start alike. Their longest common run of
turns is the prompt, rendered once; what follows is rendered for each side as
segments that say whether a model is trained on them. Only assistant turns are
trained, with their end marker; role markers and other turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.expressions import as_columns, bind

TURNS = "array<struct<role: string, text: string>>"
END = "<|end|>\n"


def _clean(value: Column) -> Column:
    """A text that cannot be taken for a marker."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _clean(turn["role"]), F.lit("|>\n"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """The number of leading turns that both conversations share."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    limit = F.least(F.size(chosen), F.size(rejected))
    first = F.array_position(same, False)
    return F.when(first > 0, F.least(limit, first - 1)).otherwise(limit).cast("int")


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _clean(t["text"]), F.lit(END))), "")


def completion(turns: Column) -> Column:
    """Turns as segments of text, each trained on or masked."""

    def segments(turn: Column) -> Column:
        trained = F.coalesce(turn["role"] == "assistant", F.lit(False))
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(_clean(turn["text"]), F.lit(END)).alias("text"), trained.alias("trained")),
        )

    return F.flatten(F.transform(turns, segments))


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``prompt_turns`` and both conversations replaced by their completions.

    ``chosen`` and ``rejected`` are arrays of (role, text) turns in order. A
    null conversation counts as empty. Equal conversations give a prompt and two
    empty completions; conversations that differ from the start give an empty
    prompt. Null roles and texts are rendered as empty text. Columns of
    ``pairs`` named prompt or prompt_turns are replaced.
    """
    sides = [F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in (chosen, rejected)]

    def split(both: Column) -> Column:
        def cut(n: Column) -> Column:
            rest = [F.slice(both[s], n + 1, F.greatest(F.size(both[s]) - n, F.lit(0))) for s in ("a", "b")]
            return F.struct(
                completion(rest[0]).alias(chosen),
                completion(rest[1]).alias(rejected),
                n.alias("prompt_turns"),
                render(F.slice(both["a"], 1, n)).alias("prompt"),
            )

        return bind(common_turns(both["a"], both["b"]), cut)

    parts = bind(F.struct(sides[0].alias("a"), sides[1].alias("b")), split)
    kept = [c for c in pairs.columns if c not in (chosen, rejected, "prompt", "prompt_turns")]
    return pairs.select(*kept, as_columns(parts))
