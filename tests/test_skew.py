"""A participant code holding a third of all links: re-keying stays exact when Spark splits the hot key."""

from __future__ import annotations

from collections import Counter

import pytest

from cohortlake.plans import catalogue, views


@pytest.fixture
def skew_settings(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_participant_is_rekeyed_exactly(spark, skew_settings):
    # Made-up participant codes: "HOT" holds a third of the links.
    who_rows = [(i, f"P{i:05d}") for i in range(3000)] + [(3000, "HOT")]
    link_rows = [(i, f"P{i % 3000:05d}", 100 + i % 7) for i in range(6000)]
    link_rows += [(6000 + i, "HOT", 100 + i % 3) for i in range(3000)]
    who = spark.createDataFrame(who_rows, "LINE_NO long, PARTICIPANT_ID string")
    links = spark.createDataFrame(link_rows, "LINE_NO long, PARTICIPANT_ID string, VARIANT_ID long").repartition(8)
    numbered = catalogue.number_participants(who)
    crosswalk = catalogue.build_crosswalk(numbered)
    rekeyed = catalogue.rekey_links(links, crosswalk)
    got = views.count_by_variant(rekeyed).collect()

    number = {code: i for i, code in who_rows}
    expected_links = Counter(v for _, _, v in link_rows)
    expected_people = {}
    for _, code, v in link_rows:
        expected_people.setdefault(v, set()).add(number[code])
    assert {r["variant_id"]: r["link_count"] for r in got} == dict(expected_links)
    assert {r["variant_id"]: r["participant_count"] for r in got} == {v: len(p) for v, p in expected_people.items()}

    rows = rekeyed.collect()
    plan = rekeyed._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "skew=true" in plan
    assert sum(1 for r in rows if r["ll_nr"] == 3000) == 3000
