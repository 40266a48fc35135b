"""Live stock totals per category from the raw table read as a stream of appends.

Spark's state store keeps, per product, the greatest version seen so far
(a streaming aggregation in update mode, checkpointed with the query). Each
batch's changed products go to their own epoch folder; the category totals
are an ordinary aggregation over each product's newest row across epochs,
so they are the same whatever the batching and order of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.operators.clean import drop_null_keys, fill_defaults
from shelfwise.policy import DEFAULT_POLICY, StockPolicy
from shelfwise.streaming.epochs import read_epochs, write_epoch

_STATE = ("product_id", "stock", "category", *VERSION_COLUMNS)


def start_product_state_stream(
    raw_stream: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    policy: StockPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Keeps each product's greatest version in streaming state; writes changed products per batch."""
    rows = fill_defaults(drop_null_keys(raw_stream).select(*_STATE), policy)
    best = rows.groupBy("product_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, "stock", "category")).alias("_b")
    ).select("product_id", *[F.col(f"_b.{c}").alias(c) for c in (*VERSION_COLUMNS, "stock", "category")])

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, changes_dir, epoch)

    return (
        best.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def category_totals(products: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per category: products whose newest row has it, their stock and how many are low."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock").cast("bigint").alias("total_stock"),
        F.count_if(F.col("stock") < policy.low_below).alias("low_products"),
    )


def totals_from_changes(spark: SparkSession, changes_dir: str, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame | None:
    """Category totals from every committed batch of product changes."""
    changes = read_epochs(spark, changes_dir)
    if changes is None:
        return None
    latest = latest_by_key(changes, ["product_id"], list(VERSION_COLUMNS), ["stock", "category"])
    return category_totals(latest, policy)


def totals_batch(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """The same totals computed over the raw table read in batch."""
    rows = fill_defaults(drop_null_keys(raw).select(*_STATE), policy)
    latest = latest_by_key(rows, ["product_id"], list(VERSION_COLUMNS), ["stock", "category"])
    return category_totals(latest, policy)
