"""Gold: the five stock reports and the alert counts handed back to the caller."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwise.operators.alerts import low_stock_alerts, stock_alert_counts
from shelfwise.operators.reports import (
    category_analysis,
    category_stock_summary,
    inventory_summary,
    low_stock_detail,
    product_inventory_join,
)
from shelfwise.policy import DEFAULT_POLICY, DEFAULT_RUN_TIME, StockPolicy
from shelfwise.sources.tables import LakeStore


@dataclass
class GoldResult:
    counts: DataFrame
    low_stock_count: int
    over_stock_count: int


def gold_publish(
    products: DataFrame,
    inventory: DataFrame,
    store: LakeStore,
    run_time=DEFAULT_RUN_TIME,
    policy: StockPolicy = DEFAULT_POLICY,
) -> GoldResult:
    """Overwrites and registers the five reports; returns the alert counts.

    The category analysis is derived from the stored category summary, so
    the product-inventory join runs once per publish.
    """
    store.ensure_database("gold")
    store.overwrite(inventory_summary(inventory), "gold", "inventory_summary")
    joined = product_inventory_join(products, inventory)
    summary = store.overwrite(category_stock_summary(joined), "gold", "category_stock_summary")
    store.overwrite(category_analysis(summary), "gold", "category_analysis")
    low = low_stock_alerts(inventory, run_time, policy)
    store.overwrite(low_stock_detail(low, products), "gold", "low_stock_detail")
    counts = store.overwrite(stock_alert_counts(inventory, policy), "gold", "stock_alerts")
    row = counts.first()
    return GoldResult(counts, int(row.low_stock_count), int(row.over_stock_count))


def report_path(store: LakeStore, name: str) -> str | None:
    """Storage folder of a published report's current version."""
    return store.current_version("gold", name)


def report_sql(store: LakeStore, sql: str) -> DataFrame:
    """Runs analyst SQL; reports are addressable as ``gold.<name>`` or ``parquet.`<path>```."""
    return store.spark.sql(sql)
