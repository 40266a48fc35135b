"""Reading the feed's tables from a folder of Parquet files named after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("feed_files", "raw_products", "stock_snapshot", "merged_files", "run_audit", "page_requests", "shelf_stock")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
