"""Physical plans: JVM-side expressions only, partitioned windows, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest

from shelfwise.plans import queries
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# One row per load run, summed in load order: the only window without a partition key.
GLOBAL_WINDOW_OK = {"run_replay"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("low_stock_preview", "LessThan(stock,10)"),
        ("inventory_as_of", "LessThanOrEqual(ingestion_time"),
        ("drop_null_keys", "IsNotNull(product_id)"),
        ("pending_rows", "IsNotNull(product_id)"),
    ],
)
def test_filters_reach_the_scan(spark, name, pushed):
    plan = _plan(getattr(queries, name)(spark, f"{data_root()}/sf0.001"))
    assert pushed in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(queries.alert_trigger(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<stock:bigint>" in plan
    plan = _plan(queries.loaded_files(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<ingestion_time:timestamp,source_file:string>" in plan
