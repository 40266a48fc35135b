"""Silver: product table, inventory upsert, merge ledger and history, alert tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.functions.timeutil import timestamp_literal
from shelfwise.operators.alerts import low_stock_alerts, overstock_alerts
from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.operators.clean import drop_null_keys, fill_defaults
from shelfwise.operators.merge import pending_versions, unabsorbed, upsert_latest
from shelfwise.operators.quality import snapshot_consistency_check
from shelfwise.policy import DEFAULT_POLICY, DEFAULT_RUN_TIME, StockPolicy
from shelfwise.schemas import INVENTORY_COLUMNS, MERGE_HISTORY_SCHEMA
from shelfwise.sources.tables import LakeStore


PRODUCT_STATE = "product_versions"
_DESCRIPTIVE = ("title", "category", "brand")


def refresh_product_versions(
    store: LakeStore, raw: DataFrame, pending_raw: DataFrame, merged_files: DataFrame,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Each product's greatest version with its raw descriptive fields, stored as silver state.

    With a stored state, only unmerged raw rows are folded in (latest per key
    over state and pending rows); otherwise the whole raw table is reduced.
    """
    cols = ["product_id", *VERSION_COLUMNS, *_DESCRIPTIVE]
    previous = store.current_version("silver", PRODUCT_STATE)
    if previous is None:
        rows = drop_null_keys(raw).select(*cols)
    else:
        fresh = unabsorbed(drop_null_keys(pending_raw).select(*cols), merged_files)
        rows = store.spark.read.parquet(previous).select(*cols).unionByName(fresh)
    latest = latest_by_key(rows, ["product_id"], list(VERSION_COLUMNS), list(_DESCRIPTIVE))
    return store.overwrite(latest, "silver", PRODUCT_STATE)


def products_from_versions(versions: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """The product table (names with defaults) from the product-version state."""
    filled = fill_defaults(versions, policy)
    return filled.select("product_id", F.col("title").alias("product_name"), "category", "brand", "source_file")


@dataclass
class SilverResult:
    products: DataFrame
    inventory: DataFrame
    low_stock: DataFrame
    over_stock: DataFrame
    inserted: int
    updated: int


def silver_refresh(
    raw: DataFrame,
    snapshot: DataFrame,
    merged_files: DataFrame,
    store: LakeStore,
    run_time=DEFAULT_RUN_TIME,
    run_id: str = "",
    policy: StockPolicy = DEFAULT_POLICY,
    raw_files: DataFrame | None = None,
) -> SilverResult:
    """One silver run; returns the stored tables.

    Order of writes: products, the quarantine of inconsistent snapshot
    products, the new inventory snapshot (a new version, so
    the snapshot being read is never overwritten), the merge history row and
    both alert tables, and only then the ledger of merged files. A crash
    before the ledger append makes the next run replay the same pending rows,
    which the versioned upsert absorbs without change.

    ``raw_files`` is the raw table's file ledger (``source_file``,
    ``ingestion_time``), when there is one. With it, only rows of loads at
    or after the earliest pending file are read for the merge. The product
    table is kept as a state of each product's greatest version and updated
    from the pending rows; it is rebuilt from the whole raw table only when
    no state exists yet.
    """
    pending_raw = raw
    if raw_files is not None:
        # Pending files come from the small file ledgers; their earliest load
        # time bounds the raw scan, and Parquet min/max statistics skip the
        # row groups of older loads.
        pending_files = unabsorbed(raw_files.select("source_file", "ingestion_time"), merged_files)
        earliest = pending_files.agg(F.min("ingestion_time")).first()[0]
        if earliest is None:
            pending_raw = raw.limit(0)
        else:
            pending_raw = raw.where(F.col("ingestion_time") >= F.lit(earliest))

    versions = refresh_product_versions(store, raw, pending_raw, merged_files, policy)
    products = store.overwrite(products_from_versions(versions, policy), "silver", "products")

    # Products whose stored rows repeat or carry a wrong status are set aside
    # for review; the upsert below keeps one greatest version per product,
    # so they cannot reach the new snapshot twice.
    issues = snapshot_consistency_check(snapshot, policy).withColumn("checked_at", timestamp_literal(run_time))
    store.append(issues, "silver", "snapshot_issues")

    pending = pending_versions(pending_raw, merged_files, policy)
    upserted = upsert_latest(snapshot, pending, policy)
    counts = Observation("merge_counts")
    observed = upserted.observe(
        counts,
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
    )
    inventory = store.overwrite(observed.select(*INVENTORY_COLUMNS), "silver", "inventory")
    metrics = counts.get
    inserted, updated = int(metrics.get("inserted", 0)), int(metrics.get("updated", 0))

    spark = raw.sparkSession
    history = spark.createDataFrame([(None, inserted, updated)], MERGE_HISTORY_SCHEMA).withColumn(
        "timestamp", timestamp_literal(run_time)
    )
    store.append(history, "silver", "merge_history")

    low = store.overwrite(low_stock_alerts(inventory, run_time, policy), "silver", "low_stock")
    over = store.overwrite(overstock_alerts(inventory, run_time, policy), "silver", "over_stock")

    files = raw_files if raw_files is not None else pending_raw
    newly = unabsorbed(files.select("source_file").distinct(), merged_files, column="source_file")
    ledger_rows = newly.select(
        "source_file", timestamp_literal(run_time).alias("merged_at"), F.lit(run_id).alias("run_id")
    )
    store.append(ledger_rows, "silver", "merged_files")
    return SilverResult(products, inventory, low, over, inserted, updated)
