"""Sales and reorder points from end-of-day shelf counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.policy import DEFAULT_POLICY, StockPolicy


def counted_sales(counts: DataFrame) -> DataFrame:
    """Each count (product_id, category, day, stock) once, with ``sold``: what the shelf lost since the count before.

    Sales of days without a count fall on the next day counted, and sales that
    a delivery hides stay hidden. Rows are dealt by product once; the windows
    over them hold one row per day.
    """
    once = counts.repartition("product_id").dropDuplicates(["product_id", "day"])
    before = F.lag("stock").over(Window.partitionBy("product_id").orderBy("day"))
    return once.withColumn("sold", F.greatest(F.coalesce(before - F.col("stock"), F.lit(0)), F.lit(0)))


def reorder_points(counts: DataFrame, lead_days: int = 7, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per product, the most it sold in any ``lead_days`` calendar days: the stock at which to reorder.

    ``fixed_rule_late`` marks products that can sell more during delivery than
    is left when the fixed low-stock rule raises its alert.
    """
    # The best stretch of days can always be moved to end on a day with sales.
    stretch = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(1 - lead_days, 0)
    sums = counted_sales(counts).withColumn("_sum", F.sum("sold").over(stretch))
    return sums.groupBy("product_id").agg(
        F.max_by("category", "day").alias("category"),
        F.max("_sum").alias("reorder_point"),
        F.count_if(F.col("stock") <= 0).alias("empty_days"),
        (F.max("_sum") > policy.low_below - 1).alias("fixed_rule_late"),
    )
