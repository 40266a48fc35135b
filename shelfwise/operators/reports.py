"""Gold reports over products and inventory.

Joins between the product dimension and inventory are plain equi-joins: both
sides grow with the catalogue, so none is forced into a broadcast; adaptive
execution switches to a broadcast at run time when a side is measured small.
Aggregates are partial-then-final, so hot categories combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.policy import DEFAULT_POLICY, StockPolicy


def product_inventory_join(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory rows with their product's name, category and brand (inner join)."""
    p = products.select("product_id", "product_name", "category", "brand")
    i = inventory.select("product_id", "stock", "price", "stock_status")
    return p.join(i, "product_id", "inner").select(
        "product_id", "product_name", "category", "brand", "stock", "price", "stock_status"
    )


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Total stock and mean price per product over inventory rows (copies counted)."""
    return inventory.groupBy("product_id").agg(
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.avg("price").alias("avg_price"),
    )


def category_stock_summary(joined: DataFrame) -> DataFrame:
    """Per category: joined rows, total stock and unweighted mean price.

    In no particular order.
    """
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.avg("price").alias("avg_price"),
    )


def category_analysis(summary_or_joined: DataFrame) -> DataFrame:
    """Total stock per category.

    Accepts the joined rows or :func:`category_stock_summary`'s output, so
    that a publishing job derives it from the summary without a second join.
    """
    if "total_stock" in summary_or_joined.columns:
        return summary_or_joined.select("category", "total_stock")
    return summary_or_joined.groupBy("category").agg(F.sum("stock").cast("bigint").alias("total_stock"))


def low_stock_preview(low_alerts: DataFrame, products: DataFrame) -> DataFrame:
    """Low-stock rows with product name, category and brand (inner join)."""
    p = products.select("product_id", "product_name", "category", "brand")
    a = low_alerts.select("product_id", "stock", "alert_level", "reorder_qty")
    return a.join(p, "product_id", "inner").select(
        "product_id", "product_name", "category", "brand", "stock", "alert_level", "reorder_qty"
    )


def low_stock_detail(low_alerts: DataFrame, products: DataFrame) -> DataFrame:
    """The restock report, in no particular order."""
    p = products.select("product_id", "product_name", "category", "brand")
    a = low_alerts.select("product_id", "stock", "price", "stock_status", "alert_level", "reorder_qty")
    joined = a.join(p, "product_id", "inner").fillna({"brand": "Unknown", "category": "Unknown"})
    return joined.select(
        "product_id", "product_name", "category", "brand", "stock", "price",
        "stock_status", "alert_level", "reorder_qty",
    )


def category_alert_matrix(low_alerts: DataFrame, over_alerts: DataFrame, products: DataFrame) -> DataFrame:
    """Alert rows and reorder units per (category, kind, level)."""
    alerts = low_alerts.select("product_id", F.lit("low").alias("kind"), "alert_level", "reorder_qty").unionByName(
        over_alerts.select("product_id", F.lit("over").alias("kind"), "alert_level", "reorder_qty")
    )
    joined = alerts.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", "kind", "alert_level").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.sum("reorder_qty").cast("bigint").alias("reorder_units"),
    )


def reorder_plan(detail: DataFrame) -> DataFrame:
    """Reorder units and spend per brand from the restock report."""
    return detail.groupBy("brand").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("reorder_qty").cast("bigint").alias("reorder_units"),
        F.sum(F.col("reorder_qty").cast("double") * F.col("price")).alias("reorder_value"),
        F.count_if(F.col("alert_level") == "Critical").alias("critical_rows"),
    )


def top_low_stock_per_category(detail: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lowest-stock products per category from the restock report.

    One candidate per product (its lowest stock), ranked by stock then id.
    Spark plans ``row_number() <= k`` with a group limit before the shuffle,
    so a large category sends at most ``k`` rows per partition.
    """
    cand = detail.groupBy("product_id").agg(
        F.min(F.struct("stock", "category", "product_name", "alert_level")).alias("c")
    ).select("product_id", "c.stock", "c.category", "c.product_name", "c.alert_level")
    w = Window.partitionBy("category").orderBy("stock", "product_id")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "stock", "alert_level"
    )


def brand_stock_summary(joined: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per brand: distinct products, rows, total stock, mean price and low-stock rows."""
    return joined.groupBy("brand").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("stock") < policy.low_below).alias("low_rows"),
    )


def inventory_value_by_category(joined: DataFrame) -> DataFrame:
    """Rows, units and stock value at current prices per (category, stored status)."""
    return joined.groupBy("category", "stock_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("stock").cast("bigint").alias("units"),
        F.sum(F.col("stock").cast("double") * F.col("price")).alias("value"),
    )


def unmatched_products(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Keys the inner product-inventory join drops, with the side they are missing from."""
    inv = inventory.groupBy("product_id").agg(F.count(F.lit(1)).alias("inventory_rows"))
    prod = products.select("product_id", F.lit(True).alias("_p"))
    both = prod.join(inv, "product_id", "full_outer")
    return both.where(F.col("_p").isNull() | F.col("inventory_rows").isNull()).select(
        "product_id",
        F.when(F.col("_p").isNull(), F.lit("no_product")).otherwise(F.lit("no_inventory")).alias("side"),
        F.coalesce(F.col("inventory_rows"), F.lit(0)).cast("bigint").alias("inventory_rows"),
    )


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (duplicates included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
