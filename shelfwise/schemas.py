"""Declared schemas of the feed, the raw table and the silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

DIMENSIONS_TYPE = T.StructType(
    [
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
    ]
)
WAREHOUSE_TYPE = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("bin", T.LongType())]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("discountPercentage", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("weight", T.LongType()),
        T.StructField("minimumOrderQuantity", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("dimensions", DIMENSIONS_TYPE),
        T.StructField("warehouse", WAREHOUSE_TYPE),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_pos", T.LongType()),
    ]
)

INVENTORY_COLUMNS = (
    "product_id",
    "stock",
    "price",
    "ingestion_time",
    "source_file",
    "source_pos",
    "stock_status",
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
    ]
)

MERGE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("updated", T.LongType()),
    ]
)
