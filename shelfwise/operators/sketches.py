"""Approximate aggregates that stay cheap at scale: distinct counts, quantiles, heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_products(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per exact category (null is its own group).

    HyperLogLog++ sketches merge map-side, so a huge category costs one
    fixed-size sketch per partition; ``rsd`` 1 % keeps every group well
    inside a 5 % error.
    """
    return raw.where(F.col("product_id").isNotNull()).groupBy("category").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products")
    )


def approx_price_quantiles(joined: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile price per category, with exact row counts."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_products(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of the keyed raw rows, with their share.

    Counting per product is a hash aggregation that combines map-side, so
    the shuffle carries one row per product and partition whatever the
    skew; the counts are exact, which meets any error bound. The total is a
    scalar subquery evaluated once.
    """
    rows = raw.where(F.col("product_id").isNotNull())
    n = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * n).select(
        "product_id", "approx_rows", (F.col("approx_rows") / n).alias("share")
    )
