"""Raw loads: all or nothing, with every field, of rewritten files, and the compacted table.

All file contents are made up for the test.
"""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.merge import rebuild_inventory
from shelfwise.plans import bronze, compaction
from shelfwise.plans.bronze import LEDGER_TABLE, RAW_LAYER, RAW_TABLE, bronze_load_folder
from shelfwise.plans.compaction import compact_raw_table
from shelfwise.plans.orchestration import scheduled_run
from shelfwise.plans.reload import reload_rewritten_folder
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.sources.landing import undeclared_values
from shelfwise.sources.tables import LakeStore
from tests.conftest import assert_same_rows


def _land(folder, name, products, hour=1):
    """Writes a page that was modified at that hour of 2025-12-01."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write(products if isinstance(products, str) else json.dumps({"products": products}))
    at = datetime(2025, 12, 1, hour).timestamp()
    os.utime(f"{folder}/{name}", (at, at))


def _product(key, stock, **more):
    return {"id": key, "title": f"Item {key}", "category": "kitchen", "price": 2.0, "stock": stock, **more}


def _tables(store):
    raw, ledger = (store.read_appended(RAW_LAYER, t) for t in (RAW_TABLE, LEDGER_TABLE))
    return [sorted((r.product_id, r.source_pos) for r in raw.collect()), sorted(tuple(r)[1:] for r in ledger.collect())]


@pytest.mark.parametrize("stopped", ["stage raw", "stage ledger", "publish raw", "publish ledger"])
def test_a_stopped_load_is_done_whole_by_the_next_run(spark, tmp_path, monkeypatch, stopped):
    landing, time = str(tmp_path / "landing"), "2025-12-02 06:00:00"
    _land(landing, "a.json", [_product(k, 5) for k in range(40)])
    _land(landing, "broken.json", '{"products": [')
    undisturbed, store = (LakeStore.fresh(spark, f"test-load-{k}") for k in range(2))
    bronze_load_folder(spark, landing, undisturbed, time)
    step, table = stopped.split()
    name, plain = {"raw": RAW_TABLE, "ledger": LEDGER_TABLE}[table], getattr(LakeStore, step)

    def failing(self, *args, **more):
        if name in args:
            if step == "stage":  # some of the output files are written
                args[0].limit(3).write.parquet(self.staged_path(RAW_LAYER, name, "half"))
                os.remove(f"{self.staged_path(RAW_LAYER, name, 'half')}/_SUCCESS".removeprefix("file:"))
            raise OSError("made-up failure")
        return plain(self, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(LakeStore, step, failing)
        with pytest.raises(OSError, match="made-up failure"):
            bronze_load_folder(spark, landing, store, time)
    bronze_load_folder(spark, landing, store, time)
    assert _tables(store) == _tables(undisturbed)


def test_unusable_files_are_read_once(spark, tmp_path, monkeypatch):
    landing, store = str(tmp_path / "landing"), LakeStore.fresh(spark, "test-unusable")
    _land(landing, "broken.json", '{"products": [')
    _land(landing, "empty.json", [])
    assert not bronze_load_folder(spark, landing, store).wrote
    monkeypatch.setattr(bronze, "read_landing", lambda *_: 1 / 0)
    assert not bronze_load_folder(spark, landing, store).wrote
    assert [r.rows for r in store.read_appended(RAW_LAYER, LEDGER_TABLE).collect()] == [0, 0]
    assert scheduled_run(spark, landing, store).first().error_message == "NO_DATA_FOUND"


def test_fields_nobody_declared_are_kept(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), LakeStore.fresh(spark, "test-fields")
    _land(landing, "a.json", [_product(1, 5), None, 7])
    bronze_load_folder(spark, landing, store, "2025-12-01 06:00:00", all_fields=False)
    more = {"Eco label": True, "eco label": "A", "size": {"w": 1.5, "h": None}, "gone": None, "big": 2**70, "list": [1, None, "x"], "text": "null"}
    _land(landing, "b.json", [_product(2, 6, **more)])
    bronze_load_folder(spark, landing, store, "2025-12-02 06:00:00")
    raw = store.read_appended(RAW_LAYER, RAW_TABLE)
    found = {r.field: json.loads(r.value) for r in undeclared_values(raw).collect()}
    assert found == {k: v for k, v in more.items() if v is not None} and raw.count() == 4
    assert undeclared_values(raw.drop("undeclared")).count() == 0


def test_rewritten_files_correct_the_inventory_once(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), LakeStore.fresh(spark, "test-reload")
    _land(landing, "a.json", [_product(1, 5), _product(2, 50)], hour=1)
    scheduled_run(spark, landing, store, "2025-12-01 06:00:00")
    _land(landing, "b.json", [_product(2, 70)], hour=7)
    scheduled_run(spark, landing, store, "2025-12-01 12:00:00")
    assert not reload_rewritten_folder(spark, landing, store).load.wrote

    _land(landing, "a.json", [_product(1, 30) | {"title": "New name"}, _product(2, 1)], hour=8)
    result = reload_rewritten_folder(spark, landing, store)
    assert {r.product_id: r.stock for r in result.inventory.collect()} == {1: 30, 2: 70}
    raw = store.read_appended(RAW_LAYER, RAW_TABLE)
    assert_same_rows(result.inventory.select(*INVENTORY_COLUMNS).collect(), rebuild_inventory(raw).select(*INVENTORY_COLUMNS).collect())
    assert not reload_rewritten_folder(spark, landing, store).load.wrote
    _land(landing, "c.json", [_product(3, 9)], hour=9)
    assert scheduled_run(spark, landing, store, "2025-12-02 06:00:00").first().status == "Succeeded"
    names = {r.product_id: r.product_name for r in store.read_current("silver", "products").collect()}
    assert names == {1: "New name", 2: "Item 2", 3: "Item 3"}


def test_a_compacted_table_takes_the_place_of_the_old_one(spark, tmp_path, monkeypatch):
    landing, store = str(tmp_path / "landing"), LakeStore.fresh(spark, "test-compact")
    _land(landing, "a.json", [_product(1, 5, colour="red"), _product(2, 50), None])
    bronze_load_folder(spark, landing, store, "2025-12-01 06:00:00")
    store.append(store.read_appended(RAW_LAYER, RAW_TABLE), RAW_LAYER, RAW_TABLE)  # a repeated append
    _land(landing, "b.json", [_product(2, 70)])
    bronze_load_folder(spark, landing, store, "2025-12-02 06:00:00")
    before = store.read_appended(RAW_LAYER, RAW_TABLE)
    inventory = rebuild_inventory(before).collect()

    stage = LakeStore.stage
    with monkeypatch.context() as patch:  # a write that loses rows
        patch.setattr(LakeStore, "stage", lambda self, rows, *args, **more: stage(self, rows.limit(2), *args, **more))
        with pytest.raises(compaction.CountMismatch):
            compact_raw_table(store)
    assert store.read_appended(RAW_LAYER, RAW_TABLE).count() == 7

    days = [tuple(r)[1:] for r in compact_raw_table(store).report.orderBy("load_day").collect()]
    assert days == [(3, 1, 2, 55, 3), (1, 1, 1, 70, 0)]
    after = store.read_appended(RAW_LAYER, RAW_TABLE)
    assert after.columns == before.columns and before.count() == 7
    assert_same_rows(rebuild_inventory(after).collect(), inventory)
    assert compact_raw_table(store).report.agg(F.sum("removed_rows")).first()[0] == 0
    _land(landing, "c.json", [_product(3, 1)])
    assert bronze_load_folder(spark, landing, store, "2025-12-03 06:00:00").rows_written == 1
    assert store.read_appended(RAW_LAYER, RAW_TABLE).count() == 5
