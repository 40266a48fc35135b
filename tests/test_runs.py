"""Run-level behaviour: failure on an empty landing, audit rows, alert gate, reruns."""

from __future__ import annotations

from datetime import datetime

from shelfwise.plans.feed_tables import read_table
from shelfwise.plans.orchestration import audited_bronze_load, orchestrated_run
from shelfwise.sources.tables import LakeStore
from tests.conftest import data_root

LISTING = "file_path string, modified_at timestamp, size_bytes bigint, body string"


def _empty_landing(spark):
    # Made-up landing rows that carry no product: an empty page and a truncated one.
    t = datetime(2025, 12, 1)
    return spark.createDataFrame(
        [("file:/landing/a.json", t, 16, '{"products": []}'), ("file:/landing/b.json", t, 10, '{"products')],
        LISTING,
    )


def test_orchestrated_run_fails_without_usable_rows(spark):
    d = f"{data_root()}/sf0.001"
    store = LakeStore.fresh(spark, "test-orchestrated-fail")
    out = orchestrated_run(
        _empty_landing(spark), read_table(spark, d, "raw_products"), read_table(spark, d, "stock_snapshot"),
        read_table(spark, d, "merged_files"), store,
    ).collect()[0]
    assert (out.status, out.rows_written, out.low_stock_count, out.alert_raised) == ("Failed", 0, 0, False)
    assert out.error_message == "NO_DATA_FOUND"
    assert store.read_appended("bronze", "raw_products") is None
    audit = store.read_appended("gold", "run_audit").collect()
    assert len(audit) == 1 and audit[0].status == "Failed" and audit[0].error_message == "NO_DATA_FOUND"


def test_orchestrated_run_succeeds_and_raises_alert(spark):
    d = f"{data_root()}/sf0.001"
    store = LakeStore.fresh(spark, "test-orchestrated-ok")
    out = orchestrated_run(
        read_table(spark, d, "feed_files"), read_table(spark, d, "raw_products"),
        read_table(spark, d, "stock_snapshot"), read_table(spark, d, "merged_files"), store,
    ).collect()[0]
    inventory = store.read("silver", "inventory")
    low = inventory.where("stock < 10").count()
    assert out.status == "Succeeded" and out.error_message is None
    assert out.rows_read == out.rows_written == store.read("bronze", "raw_products").count() > 0
    assert out.low_stock_count == low and out.alert_raised == (low > 0)
    if low:
        assert store.read_appended("gold", "alert_outbox").count() == 1
    ids = [r.product_id for r in inventory.select("product_id").collect()]
    assert len(ids) == len(set(ids))
    audit = store.read_appended("gold", "run_audit").collect()
    assert len(audit) == 1 and audit[0].status == "Succeeded" and audit[0].rows_written == out.rows_written


def test_audited_load_failure_row(spark):
    store = LakeStore.fresh(spark, "test-audit-fail")
    empty_loaded = spark.createDataFrame([], "source_file string")
    row = audited_bronze_load(_empty_landing(spark), empty_loaded, store, "stock_feed_daily").collect()[0]
    assert row.status == "Failed" and row.rows_written == 0 and row.error_message == "NO_DATA_FOUND"
    assert row.pipeline_name == "stock_feed_daily" and row.start_time <= row.end_time
