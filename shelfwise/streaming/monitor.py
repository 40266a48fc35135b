"""Hourly landing freshness: files and product rows per event-time window.

The landing listing arrives as a stream. Each file is summarised where it is
read (usable or not, how many elements), then aggregated per one-hour
tumbling window of its modification time and per path, with a watermark so
that windows older than the watermark leave the state store. Repeated
listings of a path fall in the same window and key, so they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.landing import parse_documents
from shelfwise.streaming.epochs import read_epochs, write_epoch


def start_landing_monitor(
    listing_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    watermark: str = "2 hours",
    window: str = "1 hour",
) -> StreamingQuery:
    """Per (window, file): elements and usability, written per batch in update mode."""
    parsed = parse_documents(listing_stream).select(
        "file_path", "modified_at",
        F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements"),
        F.col("reason").isNotNull().alias("unusable"),
    )
    per_file = (
        parsed.withWatermark("modified_at", watermark)
        .groupBy(F.window("modified_at", window).alias("w"), "file_path")
        .agg(F.max("elements").alias("elements"), F.max(F.col("unusable").cast("int")).alias("unusable"))
        .select(F.col("w.start").alias("window_start"), "file_path", "elements", "unusable")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out_dir, epoch)

    return (
        per_file.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hourly_landing(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One row per window with at least one file: files, product rows, unusable files."""
    got = read_epochs(spark, out_dir)
    if got is None:
        return None
    per_file = got.dropDuplicates(["window_start", "file_path"])
    return per_file.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("elements").cast("bigint").alias("product_rows"),
        F.sum("unusable").cast("bigint").alias("unusable_files"),
    )

