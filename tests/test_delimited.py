"""Comma-separated input and tab-separated export on hand-made files."""

from __future__ import annotations

import glob
import os

import pytest

from cohortlake import jobs
from cohortlake.sources import delimited

TYPES = {"LINE_NO": "bigint", "NAME": "string", "NOTE": "string"}


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_header_binding_bom_crlf_blank_lines_and_quotes(spark, scratch):
    text = (
        "﻿NOTE,LINE_NO,NAME\r\n"
        '"a, b",1,"say ""hi"""\r\n'
        "\r\n"
        '"two\nlines",2,  padded  \r\n'
        "NA,3,Ärger\r\n"
        ",4,\\back\r\n"
    )
    write(scratch, "part-0.csv", text)
    rows = {r["LINE_NO"]: r for r in delimited.read_by_header(spark, scratch, TYPES).collect()}
    assert list(rows) == [1, 2, 3, 4]
    assert rows[1]["NOTE"] == "a, b" and rows[1]["NAME"] == 'say "hi"'
    assert rows[2]["NOTE"] == "two\nlines" and rows[2]["NAME"] == "  padded  "
    assert rows[3]["NOTE"] is None and rows[3]["NAME"] == "Ärger"
    assert rows[4]["NOTE"] is None and rows[4]["NAME"] == "\\back"


def test_missing_header_column_is_an_error(spark, scratch):
    write(scratch, "part-0.csv", "LINE_NO,NAME\n1,x\n")
    with pytest.raises(ValueError):
        delimited.read_by_header(spark, scratch, TYPES)


def test_bad_lines_are_only_the_long_ones(spark, scratch):
    text = (
        "LINE_NO,NAME,NOTE\n"
        "1,a,b\n"
        "2,a,b,x\n"  # one extra field
        "3,a\n"  # short: padded, not bad
        '4,"x,y",z\n'  # comma inside quotes does not count
        '5,5" tall,b,c\n'  # stray quote in an unquoted field, still too long
        "6,a,b,\n"  # trailing comma adds an empty field
    )
    write(scratch, "part-0.csv", text)
    good, bad = delimited.split_bad_lines(spark, scratch, TYPES)
    assert sorted(r["LINE_NO"] for r in bad.collect()) == [2, 5, 6]
    good_rows = {r["LINE_NO"]: r for r in good.collect()}
    assert sorted(good_rows) == [1, 3, 4]
    assert good_rows[3]["NOTE"] is None and good_rows[4]["NAME"] == "x,y"
    with pytest.raises(delimited.BadLinesError):
        delimited.read_strict(spark, scratch, TYPES)


def test_tsv_round_trip_keeps_text(spark, scratch):
    values = [
        (1, "tab\tinside", ' lead and trail ', None),
        (2, 'quote " here', "back\\slash", "line\nbreak"),
        (3, "", "ünïcødé ✓", "NA"),
        (None, "plain", None, ""),
    ]
    df = spark.createDataFrame(values, "id bigint, a string, b string, c string").repartition(3)
    path = f"{scratch}/out"
    delimited.write_tsv(df, path)
    back = delimited.read_tsv(spark, path, delimited.column_types(df)).collect()
    expected = [tuple(None if v == "" else v for v in row) for row in values]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)
    first_file = sorted(glob.glob(f"{path}/part-*.csv"))[0]
    with open(first_file, encoding="utf-8") as f:
        assert f.readline().rstrip("\n").split("\t") == ["id", "a", "b", "c"]


def test_lenient_mode_quarantines_bad_lines(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    header = "LINE_NO,PARTICIPANT_ID,GENDER,AGE_GROUP_AT1A,AGE_GROUP_AT2A,AGE_GROUP_AT3A,DATE_OF_BIRTH,SUBCOHORTDAG3,SUBCOHORTDEEP,SUBCOHORTGWAS,SUBCOHORTUGLI"
    # Made-up participant codes.
    lines = [header, "1,LL1,1,1,,,1975,0,1,0,1", "7,LL7,2,1,,,1980,1,0,0,0,x", "8,LL8,2"]
    write(folder, "part-0.csv", "\r\n".join(lines) + "\r\n")
    quarantine = f"{scratch}/quarantine"
    got = jobs.csv_bad_line_rejects(spark, folder, "cat_who", quarantine=quarantine).collect()
    assert [r["LINE_NO"] for r in got] == [7]
    kept = spark.read.parquet(quarantine).collect()
    assert kept[0]["PARTICIPANT_ID"] == "LL7" and kept[0]["_corrupt_line"].endswith(",x")
    with pytest.raises(delimited.BadLinesError):
        jobs.csv_bad_line_rejects(spark, folder, "cat_who", strict=True)


def test_files_with_different_column_order_short_lines_and_float_numbers(spark, scratch):
    write(scratch, "part-0.csv", "LINE_NO,NAME,NOTE\n1.0,a,b\n2,short\n")
    write(scratch, "part-1.csv", "NOTE,LINE_NO,NAME\nnote,3,name\n")
    rows = delimited.read_by_header(spark, scratch, TYPES)
    assert sorted(map(tuple, rows.collect())) == [(1, "a", "b"), (2, "short", None), (3, "name", "note")]
    assert rows.count() == 3


def test_bad_line_with_shifted_columns_is_quarantined(spark, scratch):
    write(scratch, "part-0.csv", "NAME,LINE_NO,NOTE\na,1,x\nb, c,2,y\n")
    good, bad = delimited.split_bad_lines(spark, scratch, TYPES)
    assert [tuple(r) for r in good.collect()] == [(1, "a", "x")]
    assert [(r["LINE_NO"], r["_corrupt_line"]) for r in bad.collect()] == [(None, "b, c,2,y")]
