"""Low-stock and overstock alerts, the run-level alert gate and outbox messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rules import low_alert_level, low_reorder_qty, over_alert_level
from shelfwise.functions.timeutil import timestamp_literal
from shelfwise.policy import DEFAULT_POLICY, StockPolicy

_INVENTORY = ["product_id", "stock", "price", "ingestion_time", "source_file", "stock_status"]


def low_stock_alerts(inventory: DataFrame, run_time, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Inventory rows below the low threshold with a level and a reorder quantity."""
    return inventory.where(F.col("stock") < policy.low_below).select(
        *_INVENTORY,
        low_alert_level("stock", policy).alias("alert_level"),
        timestamp_literal(run_time).alias("alert_time"),
        low_reorder_qty("stock", policy).alias("reorder_qty"),
    )


def overstock_alerts(inventory: DataFrame, run_time, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Inventory rows above the over threshold with an overstock level; reorder is always 0."""
    return inventory.where(F.col("stock") > policy.over_above).select(
        *_INVENTORY,
        over_alert_level("stock", policy).alias("alert_level"),
        timestamp_literal(run_time).alias("alert_time"),
        F.lit(0).cast("int").alias("reorder_qty"),
    )


def stock_alert_counts(inventory: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Exactly one row with the low-stock and overstock row counts (zeros when empty).

    One pass and one global aggregate instead of two counted tables.
    """
    return inventory.agg(
        F.count_if(F.col("stock") < policy.low_below).alias("low_stock_count"),
        F.count_if(F.col("stock") > policy.over_above).alias("over_stock_count"),
    )


def alert_trigger(counts: DataFrame, run_time, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """One notification row when the low-stock count is positive, otherwise none."""
    low = F.coalesce(F.col("low_stock_count"), F.lit(0)).cast("bigint")
    return counts.where(low > 0).select(
        F.lit("Low stock detected").alias("message"),
        low.alias("low_stock_count"),
        F.lit(policy.low_below).cast("int").alias("reorder_threshold"),
        timestamp_literal(run_time).alias("alert_time"),
    )


def alert_messages(detail: DataFrame) -> DataFrame:
    """One outbox row per low-stock detail row: a tagged subject and a JSON body.

    The body is built with ``to_json`` so that quoting and non-ASCII text
    are handled by the JSON writer, not by string concatenation.
    """
    tag = F.concat(F.lit("["), F.upper(F.col("alert_level")), F.lit("]"))
    body = F.to_json(
        F.struct(
            F.col("product_name").alias("product_name"),
            F.col("stock").alias("current_stock"),
            F.col("alert_level").alias("alert_level"),
            F.col("reorder_qty").alias("reorder_qty"),
        )
    )
    return detail.select(
        "product_id",
        tag.alias("tag"),
        F.concat_ws(" ", tag, F.lit("Low stock:"), F.col("product_name"),
                    F.concat(F.lit("("), F.col("stock").cast("string"), F.lit(" left)"))).alias("subject"),
        body.alias("body"),
    )


def _level(stock: str, policy: StockPolicy) -> Column:
    return F.when(F.col(stock) < policy.low_below, low_alert_level(stock, policy)).otherwise("None")


def alert_changes(before: DataFrame, after: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Products whose low-stock level differs between two inventories, each with one row per product.

    A product without low stock, or missing from ``before``, has the level
    None. ``change`` is worse when the level rose towards Critical, else
    better.
    """
    old = before.select("product_id", F.col("stock").alias("_old"))
    both = after.join(old, "product_id", "left").select(
        "product_id", _level("_old", policy).alias("previous_level"), _level("stock", policy).alias("alert_level"), "stock",
        F.when(F.col("stock") < policy.low_below, low_reorder_qty("stock", policy)).otherwise(0).cast("int").alias("reorder_qty"),
    )
    ranks = F.array(*(F.lit(level) for level in ("None", "Medium", "High", "Critical")))
    worse = F.array_position(ranks, F.col("alert_level")) > F.array_position(ranks, F.col("previous_level"))
    return both.where("previous_level <> alert_level").withColumn("change", F.when(worse, "worse").otherwise("better"))
