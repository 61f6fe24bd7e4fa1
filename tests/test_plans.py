"""Physical plans: batch jobs stay in the JVM and read only what they need."""

import os

import pytest

from ribbon import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_dir

    return os.path.join(data_dir(), "sf0.001")


def test_gift_scan_is_pruned(spark, root):
    plan = _plan(queries.build_gmv_daily(spark, root))
    gift_scans = [line for line in plan.splitlines() if "gifts.parquet" in line and "ReadSchema" in line]
    assert gift_scans
    for line in gift_scans:
        schema = line.split("ReadSchema:")[1]
        assert "recipient_email" not in schema and "shipped_at" not in schema


def test_newest_row_is_a_group_limit(spark, root):
    plan = _plan(queries.stage_gifts(spark, root))
    assert "WindowGroupLimit" in plan
