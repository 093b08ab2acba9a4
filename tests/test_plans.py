"""Plan shape: scans are pruned and filtered, and no job runs Python per row."""

from __future__ import annotations

import pytest

from cohortlake import jobs
from cohortlake.plans.catalogue import Catalogue


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


PLAIN_JOBS = [
    "variable", "who", "who_when", "section", "validation_report", "denormalize_memberships",
    "count_by_variant", "cohort_counts_by_group", "nest_options", "dropped_link_counts", "wiki_conflicts",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_evaluation(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_release_filter_and_columns_reach_the_scan(spark, root):
    cat = Catalogue(spark, root)
    text = plan_text(cat.raw("cat_variable", ["VARIABLE_ID", "SUBSECTION_NAME"]))
    assert "PushedFilters: [IsNotNull(RELEASE), EqualTo(RELEASE," in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "DEFINITION_EN" not in read_schema and "VARIABLE_ID" in read_schema


NUMBERED_JOBS = ["who", "who_when", "subsection_variable", "tree", "section", "sub_section", "variable", "denormalize_memberships"]


@pytest.mark.parametrize("name", NUMBERED_JOBS)
def test_no_single_task_steps(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in text
    assert "Window " not in text
