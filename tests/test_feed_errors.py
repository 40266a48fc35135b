"""Feed and run errors that must not lose or duplicate rows.

All file contents and rows are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from shelfwise.operators.audit import audit_row
from shelfwise.operators.forecast import stock_anomaly_scores
from shelfwise.operators.merge import rebuild_inventory
from shelfwise.operators.quality import duplicate_row_report
from shelfwise.plans import orchestration
from shelfwise.plans.bronze import RAW_LAYER, RAW_TABLE
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.sources.landing import parse_documents, raw_rows
from shelfwise.sources.tables import LakeStore
from tests.conftest import assert_same_rows

PAGE = '{"products": [{"id": 1, "stock": 2}]}'


def _listing(spark, bodies):
    rows = [(f"f{i}", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, body string")


def test_a_body_is_one_document_or_unusable(spark):
    bodies = [PAGE, f"{PAGE} {PAGE}", f"{PAGE},{PAGE}", f"{PAGE} xyz", f"{PAGE}]", '{"products": [{"id": 1, "id": 2}]}', f"\n{PAGE}\n", "", None, f"\ufeff{PAGE}"]
    listing = _listing(spark, bodies)
    reasons = [r.reason for r in parse_documents(listing).orderBy("file_path").collect()]
    assert reasons == [None, "corrupt", "corrupt", "corrupt", "corrupt", None, None, "corrupt", "corrupt", None]
    assert {r.source_file: r.product_id for r in raw_rows(listing, "2025-12-01 00:00:00").collect()} == {"f0": 1, "f5": 2, "f6": 1, "f9": 1}


def test_rows_with_nulls_in_other_columns_are_not_copies(spark):
    at = datetime(2025, 12, 1)
    rows = [("a", at, 0, None, "x", [None, "y"]), ("a", at, 0, "x", None, [None, "y"]), ("a", at, 0, "x", None, ["y", None]), ("b", at, 0, None, "x", None), ("b", at, 0, None, "x", None)]
    raw = spark.createDataFrame(rows, "source_file string, ingestion_time timestamp, source_pos long, title string, brand string, tags array<string>")
    assert [(r.source_file, r.duplicated_rows, r.extra_copies) for r in duplicate_row_report(raw).collect()] == [("b", 1, 1)]


def test_audit_times_are_instants(spark):
    at = datetime(2025, 12, 1, 6, tzinfo=timezone.utc)
    row = audit_row(spark, run_id="r", pipeline_name="p", status="Succeeded", rows_read=0, rows_written=0, start_time=at, end_time=at.replace(tzinfo=None), error_message=None)
    assert [*row.select(F.unix_seconds("start_time"), F.unix_seconds("end_time")).first()] == [int(at.timestamp())] * 2


def test_a_single_jump_in_a_steady_series_is_an_anomaly(spark):
    stocks = [*range(60, 30, -1), 9000, *range(29, 5, -1)]
    rows = [(1, "Kettle", "kitchen", "Acme", s, 1.0, datetime(2025, 9, 1 + i // 24, i % 24), f"f{i:03}", 0) for i, s in enumerate(stocks)]
    raw = spark.createDataFrame(rows, "product_id long, title string, category string, brand string, stock long, price double, ingestion_time timestamp, source_file string, source_pos long")
    flagged = {r.stock for r in stock_anomaly_scores(raw).where("is_anomaly").collect()}
    assert flagged == {9000, 29}


def _land(folder, name, products):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        json.dump({"products": products}, out)


def _product(key, stock):
    return {"id": key, "title": f"Item {key}", "category": "kitchen", "price": 2.0, "stock": stock}


def test_runs_go_on_after_failures_and_ignore_other_stores(spark, monkeypatch):
    landing, store = tempfile.mkdtemp(prefix="shelfwise-landing-"), LakeStore.fresh(spark, "test-recovery")
    _land(landing, "a.json", [_product(1, 5), _product(2, 150)])

    with monkeypatch.context() as patch:  # the raw load succeeds and the next stage fails
        patch.setattr(orchestration, "silver_refresh", lambda *a, **k: 1 / 0)
        assert orchestration.scheduled_run(spark, landing, store, "2025-12-01 06:00:00").first().status == "Failed"
    again = orchestration.scheduled_run(spark, landing, store, "2025-12-01 07:00:00").first()
    assert (again.status, again.rows_written, again.low_stock_count) == ("Succeeded", 0, 1)

    other = LakeStore.fresh(spark, "test-other-store")  # takes the catalog name over
    other.overwrite(store.read_current("silver", "inventory").where("product_id = 2"), "silver", "inventory")
    _land(landing, "b.json", [_product(3, 7)])
    assert orchestration.scheduled_run(spark, landing, store, "2025-12-02 06:00:00").first().status == "Succeeded"
    raw, inventory = store.read_appended(RAW_LAYER, RAW_TABLE), store.read_current("silver", "inventory")
    assert inventory.count() == 3
    assert_same_rows(inventory.select(*INVENTORY_COLUMNS).collect(), rebuild_inventory(raw).select(*INVENTORY_COLUMNS).collect())
