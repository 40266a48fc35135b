"""Scheduled runs over a landing folder with store-owned tables: incremental equals rebuild.

All file contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from shelfwise.operators.clean import product_dimension
from shelfwise.operators.merge import rebuild_inventory
from shelfwise.plans.orchestration import scheduled_run
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.sources.tables import LakeStore
from tests.conftest import assert_same_rows


def _page(folder, name, products):
    import json

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"products": products, "total": len(products)}))


def test_two_scheduled_runs(spark):
    landing = tempfile.mkdtemp(prefix="shelfwise-sched-")
    store = LakeStore.fresh(spark, "test-scheduled")
    _page(f"{landing}/dt=2025-12-01", "p1.json", [
        {"id": 1, "title": "Kettle", "category": "kitchen", "brand": "Acme", "price": 20.0, "stock": 5},
        {"id": 2, "title": "Mug", "category": "kitchen", "price": 3.0, "stock": 150},
        None,
    ])
    first = scheduled_run(spark, landing, store, "2025-12-01 06:00:00").collect()[0]
    assert first.status == "Succeeded" and first.rows_written == 3 and first.alert_raised

    _page(f"{landing}/dt=2025-12-02", "p2.json", [
        {"id": 1, "title": "Kettle (2nd edition)", "category": "kitchen", "brand": "Acme", "price": 21.0, "stock": 40},
        {"id": 3, "title": "Lamp", "category": "lighting", "brand": "Lumo", "price": 9.0, "stock": "0"},
    ])
    second = scheduled_run(spark, landing, store, "2025-12-02 06:00:00").collect()[0]
    assert second.status == "Succeeded" and second.rows_written == 2 and second.low_stock_count == 1
    assert store.current_version("silver", "product_versions") is not None

    raw = store.read("bronze", "raw_products")
    assert_same_rows(store.read("silver", "inventory").select(*INVENTORY_COLUMNS).collect(),
                     rebuild_inventory(raw).select(*INVENTORY_COLUMNS).collect())
    assert_same_rows(store.read("silver", "products").collect(), product_dimension(raw).collect())

    third = scheduled_run(spark, landing, store, "2025-12-03 06:00:00").collect()[0]
    assert third.status == "Failed" and third.error_message == "NO_DATA_FOUND" and third.rows_written == 0
    audit = [r.status for r in store.read_appended("gold", "run_audit").orderBy("start_time").collect()]
    assert audit == ["Succeeded", "Succeeded", "Failed"]
