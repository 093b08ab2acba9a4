"""The catalogue built from comma-separated files, with expected rows written out."""

from __future__ import annotations

import os

import pytest

from cohortlake import jobs
from cohortlake.plans import publish
from cohortlake.sources.delimited import BadLinesError

# A small release, made up for the test.
FILES = {
    "cat_agegroup": "AGEGROUP_ID,LABEL\n1,0-10\n",
    "cat_gender": "GENDER_ID,LABEL\n1,MALE\n2,Female\n",
    "cat_assessment": "ASSESSMENT_ID,NAME\n1,1A\n",
    "cat_variant": "VARIANT_ID,NAME,ASSESSMENT_ID,REMARK\n101,baseline,1.0,\n",
    "cat_variable": (
        "VARIABLE_ID,VARIABLE_NAME,LABEL,DEFINITION_EN,DEFINITION_NL,SUBVARIABLE_OF,SECTION_NAME,SUBSECTION_NAME,"
        "ALT_SECTION_NAME,ALT_SUBSECTION_NAME,WIKI_HYPERLINK\n"
        '10,v10,Label,"two\nlines",NA,,Lab,Blood,,,\n'
        "11,v11,,,,10.0,Lab,Urine,,,\n"
    ),
    "cat_enumeration": "VARIABLE_ID,ENUMERATION_CODE,ENUMERATION_NL,ENUMERATION_EN\n10,1,NA,\n",
    "cat_whatwhen": "VARIABLE_ID,VARIANT_ID\n10,101\n",
    "cat_who": (
        "PARTICIPANT_ID,GENDER,AGE_GROUP_AT1A,AGE_GROUP_AT2A,AGE_GROUP_AT3A,DATE_OF_BIRTH,SUBCOHORTDAG3,SUBCOHORTDEEP,"
        "SUBCOHORTGWAS,SUBCOHORTUGLI\nP2,1,1.0,,,1975,0,1,0,1\nP1,2,1.0,,,1980,1,0,0,0\n"
    ),
    "cat_whowhen": "PARTICIPANT_ID,VARIANT_ID\nP1,101\nP9,101\nP2,101\n",
}


def write_files(folder: str, **changed: str) -> str:
    for name, text in {**FILES, **changed}.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_build_publishes_all_tables(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    target = str(tmp_path / "published")
    rows = jobs.csv_catalogue_build(spark, write_files(str(folder)), "r1", target, refuse="raise").collect()
    got: dict = {}
    for name, _, record in sorted(map(tuple, rows)):
        got.setdefault(name, []).append(record)
    assert len(got) == 12
    assert got["section"] == ["id\tname", "0\tLab"]
    assert got["variant"] == ["id\tname\tassessment_id", "101\tbaseline\t1"]
    assert got["gender_group"] == ["id\tname", "1\tmale", "2\tfemale"]
    assert got["variable"][1:] == ['10\tv10\tLabel\t101\t"two\nlines"\t\t\t0', "11\tv11\t\t\t\t\t10\t1"]
    assert got["variable_enum"][1:] == ["10\t1\tNA\t"]
    assert got["who_when"][1:] == ["0\t0\t101", "1\t1\t101"]
    assert [r.split("\t")[:3] for r in got["who"][1:]] == [["0", "1", "1"], ["1", "2", "1"]]
    assert publish.read_published(spark, target, "variable_enum").first()["label_en"] == ""
    schema = publish.current_manifest(spark, target)["schema"]
    assert [a["name"] for a in schema["section"]["attributes"]] == ["id", "name"]


def test_bad_lines_stop_the_build_but_not_the_debug_run(spark, tmp_path):
    who = FILES["cat_who"].replace("P2,1,", "x,P2,1,")
    folder = write_files(str(tmp_path), cat_who=who)
    with pytest.raises(BadLinesError):
        jobs.csv_catalogue_build(spark, folder, "r1")
    rejects = str(tmp_path / "rejects")
    counts = {r[0]: r[1:] for r in jobs.csv_debug_build(spark, folder, "r1", rejects=rejects).collect()}
    assert counts["who"] == (1, 0) and counts["who_when"] == (1, 0) and counts["variable"] == (2, 0)
    skipped = spark.read.parquet(f"{rejects}/cat_who").collect()
    assert len(skipped) == 1 and os.path.basename(skipped[0]["_file"]) == "cat_who.csv"
