"""Reorder points by brute force over all days, and the law of alert changes. All counts are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta

from shelfwise.operators.alerts import alert_changes
from shelfwise.operators.shelf import reorder_points
from shelfwise.plans import queries
from shelfwise.plans.silver import silver_refresh
from shelfwise.sources.tables import LakeStore
from shelfwise.plans.feed_tables import read_table
from tests.conftest import data_root


def test_reorder_points_over_all_stretches_of_days(spark):
    rng, first = random.Random(2), date(2025, 9, 1)
    counts = [(p, "tea", first + timedelta(d), rng.randint(0, 12)) for p in range(20) for d in range(60) if rng.random() > 0.3]
    table = spark.createDataFrame(counts + counts[::5], "product_id long, category string, day date, stock long")
    previous = {}
    for lead in (1, 7, 30):
        got = {r.product_id: r for r in reorder_points(table, lead).collect()}
        for p in range(20):
            own = [(d, s) for q, _, d, s in counts if q == p]
            sold = {d: max(0, a - s) for (_, a), (d, s) in zip(own, own[1:])}
            most = max(sum(sold.get(first + timedelta(a + k), 0) for k in range(lead)) for a in range(-lead, 60))
            assert (got[p].reorder_point, got[p].empty_days) == (most, sum(s == 0 for _, s in own))
            assert got[p].fixed_rule_late == (most > 9) and most >= previous.get(p, 0)
            previous[p] = most


def test_no_alert_changes_once_everything_is_merged(spark):
    folder = f"{data_root()}/sf0.001"
    changes = queries.alert_changes(spark, folder)
    assert changes.count() > 0
    raw, snapshot, merged = (read_table(spark, folder, t) for t in ("raw_products", "stock_snapshot", "merged_files"))
    inventory = silver_refresh(raw, snapshot, merged, LakeStore.fresh(spark, "test-changes")).inventory
    assert alert_changes(inventory, inventory).count() == 0
    stocks = {r.product_id: r.stock for r in inventory.collect()}
    assert all(stocks[r.product_id] == r.stock for r in changes.collect())
