"""The raw load as a file stream: the stream checkpoint is the file ledger.

Spark's file source records every file it has handed to a batch in the
checkpoint, so a stopped load resumes where it stopped and no file is parsed
twice; a file rewritten under a loaded path is not picked up again. The
Parquet sink commits each batch through its own log, so readers of the sink
folder see whole batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.merge import unabsorbed
from shelfwise.sources.landing import list_in_few_tasks, raw_rows


def landing_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream of ``(file_path, modified_at, size_bytes, body)``, one row per file."""
    list_in_few_tasks(spark)
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing_glob)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )


def start_raw_stream(
    spark: SparkSession,
    landing_glob: str,
    loaded: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    listing_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Starts the raw load over every file available now; returns the running query.

    ``loaded`` lists files already in the raw table before the stream
    started (a static ``source_file`` column); they are anti-joined away.
    ``ingestion_time`` is the batch's trigger time, one value per batch.
    ``listing_transform`` may adapt the listing (for example map storage
    paths to the URIs the raw table uses) before anything else happens.
    """
    listing = landing_stream(spark, landing_glob, max_files_per_trigger)
    if listing_transform is not None:
        listing = listing_transform(listing)
    fresh = unabsorbed(listing, loaded.select("source_file"), column="file_path")
    rows = raw_rows(fresh, F.current_timestamp())
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )
