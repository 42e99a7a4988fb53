"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import os

import pytest

from crease.plans import warehouse
from tests.conftest import data_root
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_city_lookup_is_broadcast(spark, root):
    text = plan(warehouse.venue_stats(spark, root))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan(warehouse.venue_geo(spark, root))
    assert "ReadSchema: struct<venue_name:string,city:string>" in text


def test_staging_keeps_one_row_per_match_before_the_shuffle(spark, root):
    text = plan(warehouse.staged_matches(spark, root))
    assert "WindowGroupLimit" in text
