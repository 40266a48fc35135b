"""Loads the new content of files that were rewritten after their load.

The rows carry the time at which the file was modified, so a correction to an
old file never overrides newer stock, and a second run finds nothing to do. A
file's old rows stay in the raw table. Unusable files change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.merge import pending_versions, rebuild_inventory, upsert_latest
from shelfwise.plans.bronze import RAW_LAYER, RAW_TABLE, BronzeResult, loaded_ledger, read_listed, store_load
from shelfwise.plans.silver import refresh_product_versions
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.sources.landing import list_landing, raw_rows
from shelfwise.sources.tables import LakeStore


@dataclass
class ReloadResult:
    load: BronzeResult
    inventory: DataFrame | None


def rewritten_files(landing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Landed files that were modified after their last load; ``loaded`` has source_file and ingestion_time."""
    last = loaded.groupBy(F.col("source_file").alias("file_path")).agg(F.max("ingestion_time").alias("_last"))
    return landing.join(last, "file_path").where(F.col("modified_at") > F.col("_last")).drop("_last")


def _append(landing: DataFrame, files: DataFrame, store: LakeStore, all_fields: bool) -> BronzeResult:
    rows = raw_rows(landing, all_fields=all_fields).dropDuplicates(["source_file", "source_pos"])
    times = files.select(F.col("file_path").alias("source_file"), F.col("modified_at").alias("ingestion_time"))
    return store_load(rows, times.distinct(), store)


def reload_rewritten_files(landing: DataFrame, raw: DataFrame, store: LakeStore, all_fields: bool = False) -> ReloadResult:
    """Appends the changed content of landed files and writes the inventory rebuilt from ``raw`` and the new rows."""
    changed = rewritten_files(landing, raw)
    files = rewritten_files(landing.select("file_path", "modified_at"), raw)
    load = _append(changed, files, store, all_fields)
    inventory = rebuild_inventory(raw.unionByName(load.rows, allowMissingColumns=True))
    return ReloadResult(load, store.overwrite(inventory, "silver", "inventory"))


def reload_rewritten_folder(spark: SparkSession, landing_dir: str, store: LakeStore, glob: str = "*.json", all_fields: bool = True) -> ReloadResult:
    """The same over a landing folder and the store's own tables; only changed files are read.

    The new rows are upserted into the inventory and into the product table's
    state, which the next silver run publishes. The inventory is None while
    the store has none.
    """
    ledger = loaded_ledger(store)
    listing = None if ledger is None else rewritten_files(list_landing(spark, landing_dir, glob), ledger)
    landing = None if listing is None else read_listed(spark, listing)
    snapshot = store.read_current("silver", "inventory")
    if landing is None:
        return ReloadResult(BronzeResult(spark.createDataFrame([], "source_file string"), 0, False), snapshot)
    load = _append(landing, listing, store, all_fields)
    if snapshot is None or not load.wrote:
        return ReloadResult(load, snapshot)
    none_merged = load.rows.select("source_file").limit(0)
    refresh_product_versions(store, store.read_appended(RAW_LAYER, RAW_TABLE), load.rows, none_merged)
    upserted = upsert_latest(snapshot, pending_versions(load.rows, none_merged)).select(*INVENTORY_COLUMNS)
    return ReloadResult(load, store.overwrite(upserted, "silver", "inventory"))
