"""Every job with reference SQL returns exactly what the SQL returns, in DuckDB, over the same tables."""

from __future__ import annotations

import pytest

from cohortlake import jobs
from cohortlake.plans import reference_sql

from .conftest import as_bag, duck_views

NAMES = reference_sql.available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        path = data_dir.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} data")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, str(folder))
    result = duck_views(folder).execute(reference_sql.reference_sql(name))
    columns = [d[0] for d in result.description]
    assert got.columns == columns
    assert as_bag(got.collect()) == as_bag(result.fetchall())
