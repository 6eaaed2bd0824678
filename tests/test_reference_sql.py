"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from marketlens.plans import jobs
from marketlens.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.sql(REFERENCE_SQL[name])
    assert df.columns == rel.columns
    assert_same_rows(df.collect(), rel.fetchall())
