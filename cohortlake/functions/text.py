"""Scalar text functions, all built from JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw text that means "no value" in every raw table except the answer options.
# Matched whole, case-sensitive, without trimming (the usual CSV reader defaults).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """Null when the text is one of NULL_TOKENS, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def join_present_ids(*cols: Column | str) -> Column:
    """Comma-joins the non-null values in argument order; '' when all are null."""
    return F.concat_ws(",", *[_col(c).cast("string") for c in cols])


def is_int32_text(c: Column | str) -> Column:
    """True when the value, written as text, is an optional '-' and digits within 32-bit range.

    Null input gives null, so callers treat null as "not checked".
    """
    text = _col(c).cast("string")
    digits_ok = text.rlike(r"^-?[0-9]+\z")
    as_number = text.try_cast("decimal(38,0)")
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        digits_ok & as_number.isNotNull() & as_number.between(INT32_MIN, INT32_MAX)
    )


def is_bool_text(c: Column | str) -> Column:
    """True when the value is 0, 1, true or false in any case; null input gives null."""
    text = _col(c).cast("string")
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(text).isin("0", "1", "true", "false")
    )
