"""Views and parameters without reference SQL, checked against brute force on the same rows."""

from __future__ import annotations

import pytest

from cohortlake import jobs
from cohortlake.plans import views

from .conftest import as_bag


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_participants_within_five_percent(spark, root):
    exact = {r["variant_id"]: r for r in jobs.count_by_variant(spark, root).collect()}
    approx = jobs.approx_count_by_variant(spark, root).collect()
    assert {r["variant_id"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["variant_id"]]
        assert r["link_count"] == e["link_count"]
        assert abs(r["approx_participants"] - e["participant_count"]) <= 0.05 * e["participant_count"]


def test_auto_id_is_unique_and_stable_across_partitioning(spark, root):
    first = jobs.auto_id_enum(spark, root)
    rows = first.collect()
    assert len({r["id"] for r in rows}) == len(rows) and all(r["id"] for r in rows)
    again = first.repartition(7).collect()
    assert as_bag(rows) == as_bag(again)
    assert as_bag(r[1:] for r in rows) == as_bag(jobs.variable_enum(spark, root).collect())


@pytest.mark.parametrize(
    "filters",
    [
        {},
        {"gender": "1"},
        {"gender": "1", "age_group_at_1a": 2},
        {"subcohort": "gwas"},
        {"variant_id": 101},
        {"gender": "2", "subcohort": "deep", "variant_id": 101},
    ],
)
def test_cohort_count_matches_brute_force(spark, root, filters):
    who = jobs.who(spark, root).toPandas()
    links = jobs.who_when(spark, root).toPandas()
    keep = who
    if "gender" in filters:
        keep = keep[keep["gender_group"] == filters["gender"]]
    if "age_group_at_1a" in filters:
        keep = keep[keep["age_group_at_1a"] == filters["age_group_at_1a"]]
    if "subcohort" in filters:
        keep = keep[keep[views.SUBCOHORT_COLUMNS[filters["subcohort"]]] == "1"]
    if "variant_id" in filters:
        linked = set(links.loc[links["variant_id"] == filters["variant_id"], "ll_nr"])
        keep = keep[keep["ll_nr"].isin(linked)]
    got = jobs.cohort_count(spark, root, **filters).collect()
    assert [r["participant_count"] for r in got] == [len(keep)]


def test_cohort_count_rejects_unknown_subcohort(spark, root):
    with pytest.raises(ValueError):
        jobs.cohort_count(spark, root, subcohort="other")


def test_lookup_search_ignores_case_but_not_accents(spark):
    df = spark.createDataFrame(
        [(1, "Émile", None), (2, "emile", "x"), (3, None, "ÉCOLE"), (42, "n", None)], "id long, name string, label string"
    )
    assert sorted(r["id"] for r in views.lookup_search(df, "é").collect()) == [1, 3]
    assert sorted(r["id"] for r in views.lookup_search(df, "E").collect()) == [1, 2, 3]
    assert sorted(r["id"] for r in views.lookup_search(df, "4").collect()) == [42]
    assert views.lookup_search(df, "").count() == 4


def test_release_select_pinned_and_missing(spark, root):
    assert jobs.release_select(spark, root).collect()[0]["release"] == "2024-9-1"
    assert jobs.release_select(spark, root, "2023-12-01").collect()[0]["release"] == "2023-12-01"
    with pytest.raises(ValueError):
        jobs.release_select(spark, root, "1999-01-01")


def test_pinned_release_builds_that_release(spark, root):
    who = jobs.who(spark, root, "2023-12-01")
    raw_rows = spark.read.parquet(f"{root}/cat_who.parquet").where("RELEASE = '2023-12-01'").count()
    assert who.count() == raw_rows
    ids = sorted(r["ll_nr"] for r in who.collect())
    assert ids == list(range(raw_rows))


def test_dense_key_range(spark):
    from cohortlake.plans.validation import dense_key_range

    def rng(values):
        return dense_key_range(spark.createDataFrame([(v,) for v in values], "k bigint"), "k")

    assert rng([0, 1, 2, 3]) == (0, 3)
    assert rng([3, None, 1, 2]) == (1, 3)
    assert rng([0, 1, 1, 2]) is None  # repeated key
    assert rng([0, 2, 3]) is None  # gap
    assert rng([None]) is None
