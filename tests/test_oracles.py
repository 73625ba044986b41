"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from tidemark import oracles, runs

from .compare import assert_same
from .conftest import data_root, duck_over

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(runs, name)(spark, folder)
    assert_same(df, con, oracles.ORACLE_SQL[name])


def test_touched_months_are_ascending(spark, folder):
    got = [r[0] for r in runs.touched_months(spark, folder).collect()]
    assert got == sorted(got) and len(got) == len(set(got))
