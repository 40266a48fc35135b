"""Named queries over a folder of feed tables: each takes (spark, data_dir).

Each function reads the tables it needs from ``data_dir`` and returns a
DataFrame. Queries whose job writes a table (reports, snapshots, ledgers)
write it to a fresh store under the session's shared folder and return what
was stored, so running a query also exercises its write path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.rules import stock_status as status_rule
from shelfwise.operators import alerts, audit, clean, fetch_log, forecast, history, merge, quality, reports, shelf, sketches
from shelfwise.plans import bronze as bronze_job
from shelfwise.plans import gold as gold_job
from shelfwise.plans import compaction, orchestration, reload
from shelfwise.plans import silver as silver_job
from shelfwise.plans.feed_tables import read_table
from shelfwise.policy import DEFAULT_RUN_TIME
from shelfwise.sources.landing import raw_rows
from shelfwise.sources.tables import LakeStore

AS_OF_DEFAULT = "2025-11-01 00:00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _products(spark, data_dir):
    return clean.product_dimension(_t(spark, data_dir, "raw_products"))


def _inventory(spark, data_dir):
    return _t(spark, data_dir, "stock_snapshot")


def _joined(spark, data_dir):
    return reports.product_inventory_join(_products(spark, data_dir), _inventory(spark, data_dir))


def _low(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    return alerts.low_stock_alerts(_inventory(spark, data_dir), run_time)


def _over(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    return alerts.overstock_alerts(_inventory(spark, data_dir), run_time)


def _detail(spark, data_dir):
    return reports.low_stock_detail(_low(spark, data_dir), _products(spark, data_dir))


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    return LakeStore.fresh(spark, name).overwrite(df, layer, name)


# alerts ----------------------------------------------------------------------
def low_stock_alerts(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Inventory rows under ten units with alert level and reorder quantity; overwrites the low-stock table."""
    return _publish(spark, _low(spark, data_dir, run_time), "silver", "low_stock")


def overstock_alerts(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Inventory rows over one hundred units with an overstock level; overwrites the overstock table."""
    return _publish(spark, _over(spark, data_dir, run_time), "silver", "over_stock")


def stock_alerts(spark, data_dir):
    """One row: low-stock and overstock row counts; overwrites the stock alerts report."""
    return _publish(spark, alerts.stock_alert_counts(_inventory(spark, data_dir)), "gold", "stock_alerts")


def alert_trigger(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """The run-level alert gate: one row when any inventory row is low on stock, else none."""
    return alerts.alert_trigger(alerts.stock_alert_counts(_inventory(spark, data_dir)), run_time)


def alert_messages(spark, data_dir):
    """One outbox message per low-stock detail row (tagged subject, JSON body), written to the outbox table."""
    store = LakeStore.fresh(spark, "outbox")
    store.append(alerts.alert_messages(_detail(spark, data_dir)), "gold", "alert_outbox")
    return store.read_appended("gold", "alert_outbox")


def alert_changes(spark, data_dir):
    """Products whose low-stock level changes by the next silver run; each worse one goes to the outbox."""
    store = LakeStore.fresh(spark, "alert_changes")
    snapshot = _inventory(spark, data_dir)
    pending = merge.pending_versions(_t(spark, data_dir, "raw_products"), _t(spark, data_dir, "merged_files"))
    before, after = (merge.upsert_latest(snapshot, rows) for rows in (pending.where("false"), pending))
    changes = store.overwrite(alerts.alert_changes(before, after), "silver", "alert_changes")
    store.append(changes.where("change = 'worse'"), "gold", "alert_outbox")
    return changes


def low_stock_preview(spark, data_dir):
    """Low-stock rows with product name, category and brand, for a quick look."""
    return reports.low_stock_preview(_low(spark, data_dir), _products(spark, data_dir))


def low_stock_detail(spark, data_dir):
    """The restock report, lowest stock first; overwrites the stored report."""
    stored = _publish(spark, _detail(spark, data_dir), "gold", "low_stock_detail")
    return stored.orderBy("stock", "product_id")


def category_alert_matrix(spark, data_dir):
    """Alert rows and reorder units per category, alert kind and level."""
    return reports.category_alert_matrix(_low(spark, data_dir), _over(spark, data_dir), _products(spark, data_dir))


def reorder_plan(spark, data_dir):
    """Reorder units and spend per brand from the restock report."""
    return reports.reorder_plan(_detail(spark, data_dir))


def top_low_stock_per_category(spark, data_dir, k: int = 5):
    """The k most urgent low-stock products of each category."""
    return reports.top_low_stock_per_category(_detail(spark, data_dir), k)


# sketches ------------------------------------------------------------------------
def approx_distinct_products(spark, data_dir):
    """Estimated distinct products per category over the raw history (HyperLogLog)."""
    return sketches.approx_distinct_products(_t(spark, data_dir, "raw_products"))


def approx_price_quantiles(spark, data_dir):
    """Approximate median and 90th-percentile price per category over current inventory."""
    return sketches.approx_price_quantiles(_joined(spark, data_dir))


def approx_heavy_products(spark, data_dir):
    """Products holding at least 2 % of the keyed raw rows: the skew joins and merges must absorb."""
    return sketches.heavy_products(_t(spark, data_dir, "raw_products"))


# shelf counts ------------------------------------------------------------------
def reorder_points(spark, data_dir, lead_days: int = 7):
    """Per product, the stock at which to reorder so that sales during delivery do not empty the shelf."""
    return shelf.reorder_points(_t(spark, data_dir, "shelf_stock"), lead_days)


# forecasting -------------------------------------------------------------------
def stockout_forecast(spark, data_dir):
    """Chance that each product's next feed version is low on stock (shrunk Markov estimate)."""
    return forecast.stockout_forecast(_t(spark, data_dir, "raw_products"))


def stock_anomaly_scores(spark, data_dir):
    """Robust scores of each stock change against its product and category, flagging outliers."""
    return forecast.stock_anomaly_scores(_t(spark, data_dir, "raw_products"))


# cleaning ------------------------------------------------------------------------
def drop_null_keys(spark, data_dir):
    """Raw rows with a product key, duplicates kept."""
    return clean.drop_null_keys(_t(spark, data_dir, "raw_products")).select(
        "product_id", "source_file", "source_pos", "ingestion_time"
    )


def fill_defaults(spark, data_dir):
    """Keyed raw rows with null names, categories, brands, stock and prices replaced by defaults."""
    rows = clean.drop_null_keys(_t(spark, data_dir, "raw_products"))
    return clean.fill_defaults(rows).select(
        "product_id", "title", "category", "brand", "stock", "price", "source_file", "source_pos"
    )


def dedupe_per_file(spark, data_dir):
    """One row per product and file: the last occurrence in the file's array."""
    return clean.dedupe_per_file(_t(spark, data_dir, "raw_products")).select(
        "product_id", "source_file", "source_pos", "stock", "price", "ingestion_time"
    )


def product_dimension(spark, data_dir):
    """The product table from each product's newest version; overwrites the stored table."""
    return _publish(spark, _products(spark, data_dir), "silver", "products")


def inventory_fact(spark, data_dir):
    """Per-file inventory rows with stock status, without merging across files."""
    return clean.inventory_fact(_t(spark, data_dir, "raw_products"))


def stock_status(spark, data_dir):
    """Each snapshot row's status recomputed from stock, next to the stored one."""
    inv = _inventory(spark, data_dir)
    status = status_rule("stock")
    return inv.select(
        "product_id", "stock", status.alias("status"), F.col("stock_status").alias("stored_status"),
        (status == F.col("stock_status")).alias("agrees"),
    )


# merging -------------------------------------------------------------------------
def _pending(spark, data_dir):
    return merge.pending_rows(_t(spark, data_dir, "raw_products"), _t(spark, data_dir, "merged_files"))


def pending_rows(spark, data_dir):
    """Raw rows the inventory has not merged yet, one per product and file, with defaults."""
    return _pending(spark, data_dir)


def merge_rows(spark, data_dir):
    """The literal merge of pending rows into the snapshot, duplicates and multiple-match failure included."""
    return merge.merge_rows(_inventory(spark, data_dir), _pending(spark, data_dir))


def upsert_latest(spark, data_dir):
    """The versioned upsert of pending rows into the snapshot, with the action taken per product."""
    return merge.upsert_latest(_inventory(spark, data_dir), _pending(spark, data_dir))


def merge_history(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Inserted and updated counts of the upsert, appended to the merge metrics table."""
    upserted = merge.upsert_latest(_inventory(spark, data_dir), _pending(spark, data_dir))
    store = LakeStore.fresh(spark, "merge_history")
    store.append(merge.merge_counts(upserted, run_time), "silver", "merge_history")
    return store.read_appended("silver", "merge_history")


def inventory_rebuild(spark, data_dir):
    """Current inventory rebuilt from the whole raw table; written as a new snapshot version."""
    return _publish(spark, merge.rebuild_inventory(_t(spark, data_dir, "raw_products")), "silver", "inventory")


def inventory_as_of(spark, data_dir, as_of=AS_OF_DEFAULT):
    """Inventory as it stood at a past moment, rebuilt from rows loaded by then."""
    return merge.inventory_as_of(_t(spark, data_dir, "raw_products"), as_of).drop("source_pos")


def silver_refresh(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """One silver run over the tables; returns the new inventory snapshot."""
    store = LakeStore.fresh(spark, "silver")
    result = silver_job.silver_refresh(
        _t(spark, data_dir, "raw_products"), _inventory(spark, data_dir),
        _t(spark, data_dir, "merged_files"), store, run_time,
    )
    return result.inventory


def run_replay(spark, data_dir):
    """Per load run in time order: products inserted, updated and the inventory size after it."""
    return history.run_replay(_t(spark, data_dir, "raw_products"))


# history -------------------------------------------------------------------------
def product_stock_history(spark, data_dir):
    """Every stock version of each product with its validity interval (type-2 history)."""
    return history.product_stock_history(_t(spark, data_dir, "raw_products"))


def stock_change_events(spark, data_dir):
    """One event per version whose stock differs from the product's previous version."""
    return history.stock_change_events(_t(spark, data_dir, "raw_products"))


def price_change_report(spark, data_dir):
    """Products whose price moved between their last two versions, with the relative change."""
    return history.price_change_report(_t(spark, data_dir, "raw_products"))


def attribute_changes(spark, data_dir):
    """Products whose name, category or brand took two or more values, with the newest."""
    return history.attribute_changes(_t(spark, data_dir, "raw_products"))


def alert_level_transitions(spark, data_dir):
    """Counts of moves between stock states over consecutive versions."""
    return history.alert_level_transitions(_t(spark, data_dir, "raw_products"))


def stockout_spells(spark, data_dir):
    """Runs of versions with no stock, when they ended and how many hours they lasted."""
    return history.stockout_spells(_t(spark, data_dir, "raw_products"))


def daily_category_stock(spark, data_dir):
    """End-of-day products, stock and low-stock products per category for every feed day."""
    return history.daily_category_stock(_t(spark, data_dir, "raw_products"))


# raw-table quality ---------------------------------------------------------------
def late_file_report(spark, data_dir):
    """Raw files loaded on a later day than the date in their path, with their rows."""
    return quality.late_file_report(_t(spark, data_dir, "raw_products"))


def loaded_files(spark, data_dir):
    """The raw table's files with rows, first load time and number of loads."""
    return quality.loaded_files_report(_t(spark, data_dir, "raw_products"))


def feed_quality_profile(spark, data_dir):
    """Per raw file, counts of the defects the cleaning rules absorb."""
    return quality.feed_quality_profile(_t(spark, data_dir, "raw_products"))


def duplicate_row_report(spark, data_dir):
    """Raw rows appended more than once per file and load, as retried loads leave them."""
    return quality.duplicate_row_report(_t(spark, data_dir, "raw_products"))


def stale_pending_rows(spark, data_dir):
    """Pending rows no newer than the snapshot's version, which a literal merge would insert."""
    return quality.stale_pending_rows(_pending(spark, data_dir), _inventory(spark, data_dir))


def category_variants(spark, data_dir):
    """Category spellings that differ only in case or surrounding white space."""
    return quality.category_variants(_t(spark, data_dir, "raw_products"))


def ledger_reconciliation(spark, data_dir):
    """Each file of the raw table or the merge ledger: merged, pending or orphan."""
    return quality.ledger_reconciliation(_t(spark, data_dir, "raw_products"), _t(spark, data_dir, "merged_files"))


def replayed_files(spark, data_dir):
    """Files the merge absorbed two or more times."""
    return quality.replayed_files(_t(spark, data_dir, "merged_files"))


def snapshot_consistency_check(spark, data_dir):
    """Snapshot products with repeated rows, stale extra versions or a wrong stored status."""
    return quality.snapshot_consistency_check(_inventory(spark, data_dir))


# landing ---------------------------------------------------------------------------
def _landing(spark, data_dir):
    return _t(spark, data_dir, "feed_files")


def add_lineage(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Elements stamped with the load's run time and their file URI."""
    # Repeated listings of a path are copies: the narrow element rows are
    # de-duplicated, so file bodies never move through a shuffle.
    rows = raw_rows(_landing(spark, data_dir), run_time)
    return rows.select("source_file", "source_pos", "product_id", "ingestion_time").dropDuplicates(
        ["source_file", "source_pos"]
    )


def new_files_only(spark, data_dir):
    """Elements of landed files the raw table does not hold yet."""
    loaded = _t(spark, data_dir, "raw_products").select("source_file")
    fresh = merge.unabsorbed(_landing(spark, data_dir), loaded, column="file_path")
    rows = raw_rows(fresh, DEFAULT_RUN_TIME).select("source_file", "source_pos", "product_id")
    return rows.dropDuplicates(["source_file", "source_pos"])


def fetch_reconciliation(spark, data_dir):
    """Every page of each catalogue fetch and whether it landed; those that did not are written down to be fetched again."""
    store = LakeStore.fresh(spark, "fetch_reconciliation")
    landed = _landing(spark, data_dir).select("file_path").union(_t(spark, data_dir, "raw_products").select("source_file"))
    pages = store.overwrite(fetch_log.fetch_reconciliation(_t(spark, data_dir, "page_requests"), landed), "bronze", "fetched_pages")
    store.overwrite(pages.where("state <> 'landed'"), "bronze", "pages_to_fetch")
    return pages


# layer jobs ------------------------------------------------------------------------
def bronze_load(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """The incremental raw load over the landing table; returns the rows appended."""
    store = LakeStore.fresh(spark, "bronze")
    result = bronze_job.bronze_load(_landing(spark, data_dir), _t(spark, data_dir, "raw_products"), store, run_time)
    return result.rows


def reload_rewritten_files(spark, data_dir):
    """Loads files whose content changed after their load; returns the inventory with the corrections."""
    store = LakeStore.fresh(spark, "reload")
    return reload.reload_rewritten_files(_landing(spark, data_dir), _t(spark, data_dir, "raw_products"), store).inventory


def compact_raw_table(spark, data_dir):
    """Rewrites the raw table by load day without repeated appends; returns the figures of each day."""
    return compaction.compact_raw_table(LakeStore.fresh(spark, "compact"), _t(spark, data_dir, "raw_products")).report


def gold_publish(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Publishes the five reports; returns the low-stock and overstock counts."""
    store = LakeStore.fresh(spark, "gold")
    # The product table is written once and read back, so the raw table is
    # aggregated once for all reports.
    products = store.overwrite(_products(spark, data_dir), "silver", "products")
    return gold_job.gold_publish(products, _inventory(spark, data_dir), store, run_time).counts


def orchestrated_run(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """One scheduled run end to end; returns its outcome and leaves an audit row."""
    store = LakeStore.fresh(spark, "orchestrated")
    return orchestration.orchestrated_run(
        _landing(spark, data_dir), _t(spark, data_dir, "raw_products"), _inventory(spark, data_dir),
        _t(spark, data_dir, "merged_files"), store, run_time,
    )


def run_audit(spark, data_dir, pipeline_name: str = "stock_feed_daily", start_time=None, end_time=None):
    """A raw load that records a truthful audit row; returns that row."""
    store = LakeStore.fresh(spark, "audit")
    return orchestration.audited_bronze_load(
        _landing(spark, data_dir), _t(spark, data_dir, "raw_products"), store, pipeline_name,
        start_time=start_time, end_time=end_time,
    )


# reports ---------------------------------------------------------------------------
def product_inventory_join(spark, data_dir):
    """Inventory rows joined to their product's name, category and brand."""
    return _joined(spark, data_dir)


def inventory_summary(spark, data_dir):
    """Total stock and mean price per product; overwrites the stored report."""
    return _publish(spark, reports.inventory_summary(_inventory(spark, data_dir)), "gold", "inventory_summary")


def category_analysis(spark, data_dir):
    """Total stock per category; overwrites the stored report."""
    return _publish(spark, reports.category_analysis(_joined(spark, data_dir)), "gold", "category_analysis")


def category_stock_summary(spark, data_dir):
    """Rows, total stock and mean price per category, smallest stock first; overwrites the stored report."""
    stored = _publish(spark, reports.category_stock_summary(_joined(spark, data_dir)), "gold", "category_stock_summary")
    return stored.orderBy("total_stock", "category")


def brand_stock_summary(spark, data_dir):
    """Distinct products, rows, stock, mean price and low-stock rows per brand."""
    return reports.brand_stock_summary(_joined(spark, data_dir))


def inventory_value_by_category(spark, data_dir):
    """Units and stock value at current prices per category and stored status."""
    return reports.inventory_value_by_category(_joined(spark, data_dir))


def unmatched_products(spark, data_dir):
    """Keys the product-inventory join drops, and on which side they are missing."""
    return reports.unmatched_products(_products(spark, data_dir), _inventory(spark, data_dir))


def layer_row_counts(spark, data_dir, run_time=DEFAULT_RUN_TIME):
    """Row counts of the raw, product, inventory and alert tables."""
    return reports.layer_row_counts(
        {
            "raw": _t(spark, data_dir, "raw_products"),
            "products": _products(spark, data_dir),
            "inventory": _inventory(spark, data_dir),
            "low_stock": _low(spark, data_dir, run_time),
            "over_stock": _over(spark, data_dir, run_time),
        }
    )


# audit ---------------------------------------------------------------------------
def audit_cleanup(spark, data_dir):
    """The exported audit strings as typed rows with run durations."""
    return audit.audit_cleanup(_t(spark, data_dir, "run_audit"))


def run_outcome_summary(spark, data_dir):
    """Runs, outcomes and timing anomalies per job and day."""
    return audit.run_outcome_summary(audit.audit_cleanup(_t(spark, data_dir, "run_audit")))


def last_successful_run(spark, data_dir):
    """Each job's most recent successful run."""
    return audit.last_successful_run(audit.audit_cleanup(_t(spark, data_dir, "run_audit")))


# own additions -----------------------------------------------------------------
def snapshot_drift(spark, data_dir):
    """Products whose stored snapshot disagrees with a rebuild from merged raw files."""
    return quality.snapshot_drift(_inventory(spark, data_dir), _t(spark, data_dir, "raw_products"),
                                  _t(spark, data_dir, "merged_files"))


def category_share_shift(spark, data_dir):
    """Category shares of products and stock on the feed's first and last day."""
    return history.category_share_shift(history.daily_category_stock(_t(spark, data_dir, "raw_products")))


def days_of_cover(spark, data_dir):
    """Days each product's current stock lasts at its average daily depletion."""
    return forecast.days_of_cover(_t(spark, data_dir, "raw_products"))
