"""Cleaning of raw rows: keys, defaults, per-file dedupe and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rules import stock_status
from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.policy import DEFAULT_POLICY, StockPolicy


def drop_null_keys(raw: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose key is not null, duplicates kept; pushed down to the Parquet scan."""
    return raw.where(F.col(key).isNotNull())


def fill_defaults(df: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Replaces nulls (only nulls) with the feed's defaults; empty strings stay."""
    present = {k: v for k, v in policy.defaults.items() if k in df.columns}
    return df.withColumns(
        {k: F.coalesce(F.col(k), F.lit(v).cast(df.schema[k].dataType)) for k, v in present.items()}
    )


def dedupe_per_file(raw: DataFrame, payload=("stock", "price")) -> DataFrame:
    """One row per (product_id, source_file): the last occurrence in the file's array.

    The greatest ``source_pos`` wins; between copies of a file appended by
    more than one load, the greatest ``ingestion_time``. Null keys are dropped.
    """
    rows = drop_null_keys(raw)
    return latest_by_key(
        rows,
        keys=["product_id", "source_file"],
        order=["source_pos", "ingestion_time"],
        payload=list(payload),
    )


def clean_versions(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per-file versions with defaults: one row per (product_id, source_file)."""
    deduped = dedupe_per_file(raw)
    return fill_defaults(deduped, policy)


def product_dimension(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per product from its greatest version, descriptive columns with defaults.

    Columns: product_id, product_name, category, brand, source_file. A
    renamed product shows its newest title.
    """
    latest = latest_by_key(
        drop_null_keys(raw),
        keys=["product_id"],
        order=list(VERSION_COLUMNS),
        payload=["title", "category", "brand"],
    )
    filled = fill_defaults(latest, policy)
    return filled.select(
        "product_id",
        F.col("title").alias("product_name"),
        "category",
        "brand",
        "source_file",
    )


def inventory_fact(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per-file inventory rows with a stock status; no merging across files."""
    versions = clean_versions(raw, policy)
    return versions.select(
        "product_id",
        "source_file",
        "stock",
        "price",
        "ingestion_time",
        "source_pos",
        stock_status("stock", policy).alias("stock_status"),
    )
