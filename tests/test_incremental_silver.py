"""Two incremental silver runs (ledgers and product state) equal one rebuild from the raw table."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.clean import product_dimension
from shelfwise.operators.merge import rebuild_inventory
from shelfwise.plans.feed_tables import read_table
from shelfwise.plans.silver import silver_refresh
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.sources.tables import LakeStore
from tests.conftest import assert_same_rows, data_root
from tests.helpers import SNAPSHOT_SCHEMA


def test_incremental_equals_rebuild(spark):
    raw = read_table(spark, f"{data_root()}/sf0.001", "raw_products")
    cutoff = raw.agg(F.percentile_approx(F.unix_micros("ingestion_time"), 0.5)).first()[0]
    early = raw.where(F.unix_micros("ingestion_time") <= cutoff)
    store = LakeStore.fresh(spark, "test-incremental")
    empty_ledger = spark.createDataFrame([], "source_file string, merged_at timestamp, run_id string")
    empty_snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)

    silver_refresh(early, empty_snapshot, empty_ledger, store, "2025-12-01 00:00:00", "run-1")
    ledger = raw.groupBy("source_file").agg(F.min("ingestion_time").alias("ingestion_time"))
    second = silver_refresh(
        raw, store.read("silver", "inventory"), store.read_appended("silver", "merged_files"), store,
        "2025-12-31 00:00:00", "run-2", raw_files=ledger,
    )
    assert store.current_version("silver", "product_versions") is not None
    assert_same_rows(second.products.collect(), product_dimension(raw).collect())
    assert_same_rows(second.inventory.select(*INVENTORY_COLUMNS).collect(),
                     rebuild_inventory(raw).select(*INVENTORY_COLUMNS).collect())
    merged = store.read_appended("silver", "merged_files")
    assert merged.select("source_file").distinct().count() == raw.select("source_file").distinct().count()
    history = store.read_appended("silver", "merge_history").orderBy("timestamp").collect()
    assert len(history) == 2 and history[0].updated == 0
    assert history[0].inserted + history[1].inserted == raw.where("product_id IS NOT NULL").select("product_id").distinct().count()
