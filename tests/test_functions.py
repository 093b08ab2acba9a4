"""Column functions on edge-case text."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlake.functions import NULL_TOKENS, is_bool_text, is_int32_text, join_present_ids, null_if_token


def values(spark, column, items, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


def test_null_tokens_are_whole_exact_matches(spark):
    near = [" NA", "NA ", "na", "None", "nil", "N / A", "#n/a", "0", "-"]
    got = values(spark, null_if_token("v"), list(NULL_TOKENS) + near + [None])
    assert got == [None] * len(NULL_TOKENS) + near + [None]


def test_int32_text(spark):
    items = ["0", "-0", "007", "2147483647", "-2147483648", "2147483648", "-2147483649", "+1", " 2", "1.0", "1e3", "", "x", None]
    got = values(spark, is_int32_text("v"), items)
    assert got == [True, True, True, True, True, False, False, False, False, False, False, False, False, None]


def test_int32_of_numbers(spark):
    got = values(spark, is_int32_text("v"), [1, -5, 3_000_000_000, None], "bigint")
    assert got == [True, True, False, None]


def test_bool_text(spark):
    items = ["0", "1", "true", "FALSE", "True", "yes", "2", " 1", "", None]
    got = values(spark, is_bool_text("v"), items)
    assert got == [True, True, True, True, True, False, False, False, False, None]


def test_join_present_ids_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(4, 0), (4, 4), (None, 2), (None, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(join_present_ids("a", "b")).collect()]
    assert got == ["4,0", "4,4", "2", ""]


def test_lower_case_is_unicode_aware(spark):
    got = values(spark, F.lower("v"), ["MALE", "Other ", "ÉCOLE", "İ"])
    assert got[:3] == ["male", "other ", "école"]


def test_a_line_break_after_digits_is_not_a_number(spark):
    from cohortlake.functions import text

    df = spark.createDataFrame([("1975",), ("1975\n",)], "v string")
    assert [r[0] for r in df.select(text.is_int32_text("v")).collect()] == [True, False]
