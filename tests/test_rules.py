"""Threshold boundaries of stock status and alert levels, from both sides."""

from __future__ import annotations

from datetime import datetime

from shelfwise.operators.alerts import alert_trigger, low_stock_alerts, overstock_alerts, stock_alert_counts
from shelfwise.operators.clean import fill_defaults
from tests.helpers import SNAPSHOT_SCHEMA

# Raw stock -> (status, alert table, level, reorder); None stands for a null raw stock.
BOUNDARIES = [
    (None, "Low", "low", "Critical", 100),
    (0, "Low", "low", "Critical", 100),
    (-1, "Low", "low", "High", 75),
    (1, "Low", "low", "High", 75),
    (3, "Low", "low", "High", 75),
    (4, "Low", "low", "Medium", 50),
    (9, "Low", "low", "Medium", 50),
    (10, "Normal", None, None, None),
    (100, "Normal", None, None, None),
    (101, "Over", "over", "Medium", 0),
    (150, "Over", "over", "Medium", 0),
    (151, "Over", "over", "High", 0),
    (200, "Over", "over", "High", 0),
    (201, "Over", "over", "Critical", 0),
]


def test_boundaries(spark):
    from shelfwise.functions.rules import stock_status

    t = datetime(2025, 9, 1)
    raw = spark.createDataFrame(
        [(i, s, 2.0, t, "f.json", i, None) for i, (s, *_rest) in enumerate(BOUNDARIES)], SNAPSHOT_SCHEMA
    )
    inv = fill_defaults(raw).withColumn("stock_status", stock_status("stock"))
    got_status = {r.product_id: r.stock_status for r in inv.collect()}
    low = {r.product_id: (r.alert_level, r.reorder_qty) for r in low_stock_alerts(inv, t).collect()}
    over = {r.product_id: (r.alert_level, r.reorder_qty) for r in overstock_alerts(inv, t).collect()}
    for i, (_, st, table, level, qty) in enumerate(BOUNDARIES):
        assert got_status[i] == st
        if table == "low":
            assert low[i] == (level, qty) and i not in over
        elif table == "over":
            assert over[i] == (level, qty) and i not in low
        else:
            assert i not in low and i not in over


def test_alert_counts_and_trigger(spark):
    t = datetime(2025, 9, 1)
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    counts = stock_alert_counts(empty).collect()
    assert [tuple(r) for r in counts] == [(0, 0)]
    assert alert_trigger(stock_alert_counts(empty), t).count() == 0
    two_low = spark.createDataFrame(
        [(1, 2, 1.0, t, "f", 0, "Low"), (1, 2, 1.0, t, "f", 0, "Low"), (2, 500, 1.0, t, "f", 1, "Over")],
        SNAPSHOT_SCHEMA,
    )
    row = alert_trigger(stock_alert_counts(two_low), "2026-01-01 00:00:00").collect()
    assert len(row) == 1 and row[0].low_stock_count == 2 and row[0].reorder_threshold == 10
    assert row[0].alert_time == datetime(2026, 1, 1)
