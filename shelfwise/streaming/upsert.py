"""Current inventory kept up to date from a stream of raw rows, one upsert per micro-batch.

The greatest version of each product always wins, so the result does not
depend on how rows are split into batches or on their order, and a batch
replayed after a restart changes nothing. Each batch's inventory is written
to its own epoch folder; the newest complete one is the current inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.operators.clean import drop_null_keys, fill_defaults
from shelfwise.operators.merge import upsert_latest
from shelfwise.policy import DEFAULT_POLICY, StockPolicy
from shelfwise.schemas import INVENTORY_COLUMNS
from shelfwise.streaming.epochs import latest_epoch, write_epoch


def batch_latest(rows: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """A batch of raw rows reduced to each product's greatest version, with defaults.

    Equivalent to the per-file dedupe followed by the latest-version pick,
    because the position inside a file is the last field of the version.
    """
    clean = fill_defaults(drop_null_keys(rows).select("product_id", "stock", "price", *VERSION_COLUMNS), policy)
    return latest_by_key(clean, ["product_id"], list(VERSION_COLUMNS), ["stock", "price"])


def start_upsert_stream(
    raw_stream: DataFrame,
    start_snapshot: DataFrame,
    inventory_dir: str,
    checkpoint_dir: str,
    policy: StockPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Upserts every micro-batch of raw rows into the inventory under ``inventory_dir``."""
    spark = raw_stream.sparkSession

    def upsert(batch: DataFrame, epoch: int) -> None:
        current = latest_epoch(spark, inventory_dir, below=epoch)
        base = current if current is not None else start_snapshot.select(*INVENTORY_COLUMNS)
        merged = upsert_latest(base, batch_latest(batch, policy), policy).select(*INVENTORY_COLUMNS)
        write_epoch(merged, inventory_dir, epoch)

    return (
        raw_stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_inventory(spark: SparkSession, inventory_dir: str, start_snapshot: DataFrame) -> DataFrame:
    """The newest committed inventory, or the starting snapshot before the first batch."""
    got = latest_epoch(spark, inventory_dir)
    return got if got is not None else start_snapshot.select(*INVENTORY_COLUMNS)


