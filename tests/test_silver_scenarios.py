"""Silver runs over handmade loads: superseded files, renamed products, reruns with nothing new."""

from __future__ import annotations

from datetime import datetime

from shelfwise.plans.silver import silver_refresh
from shelfwise.sources.tables import LakeStore
from tests.helpers import SNAPSHOT_SCHEMA

RAW = "product_id bigint, title string, category string, brand string, price double, stock bigint, " \
      "ingestion_time timestamp, source_file string, source_pos bigint"
T1, T2, T3 = datetime(2025, 9, 1), datetime(2025, 9, 2), datetime(2025, 9, 3)
FILE_A = [(1, "Kettle", "kitchen", "Acme", 10.0, 5, T1, "A.json", 0), (2, "Mug", "kitchen", None, 3.0, 40, T1, "A.json", 1)]
FILE_B = [(1, "Kettle (2nd edition)", "kitchen", "Acme", 11.0, 150, T2, "B.json", 0),
          (2, "Mug", "kitchen", None, 3.5, 0, T2, "B.json", 1)]


def _run(spark, store, rows, when, run_id):
    raw = spark.createDataFrame(rows, RAW)
    snapshot = store.read("silver", "inventory") if store.current_version("silver", "inventory") else \
        spark.createDataFrame([], SNAPSHOT_SCHEMA)
    ledger = store.read_appended("silver", "merged_files")
    if ledger is None:
        ledger = spark.createDataFrame([], "source_file string, merged_at timestamp, run_id string")
    return silver_refresh(raw, snapshot, ledger, store, when, run_id)


def test_superseded_file_and_rename(spark):
    store = LakeStore.fresh(spark, "test-scenarios")
    _run(spark, store, FILE_A, T1, "r1")
    second = _run(spark, store, FILE_A + FILE_B, T2, "r2")
    inv = {r.product_id: (r.stock, r.stock_status, r.source_file) for r in second.inventory.collect()}
    assert inv == {1: (150, "Over", "B.json"), 2: (0, "Low", "B.json")}
    names = {r.product_id: (r.product_name, r.brand) for r in second.products.collect()}
    assert names == {1: ("Kettle (2nd edition)", "Acme"), 2: ("Mug", "Unknown")}
    assert {r.product_id: r.alert_level for r in second.low_stock.collect()} == {2: "Critical"}
    assert {r.product_id: r.alert_level for r in second.over_stock.collect()} == {1: "Medium"}
    # Nothing new: the rerun changes no row, inserts and updates nothing.
    third = _run(spark, store, FILE_A + FILE_B, T3, "r3")
    assert sorted(map(tuple, third.inventory.collect())) == sorted(map(tuple, second.inventory.collect()))
    assert (third.inserted, third.updated) == (0, 0)
    history = [(r.inserted, r.updated) for r in store.read_appended("silver", "merge_history").orderBy("timestamp").collect()]
    assert history == [(2, 0), (0, 2), (0, 0)]
