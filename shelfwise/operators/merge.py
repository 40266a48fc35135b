"""Incremental inventory: pending rows, the literal merge and the versioned upsert.

Inventory holds one row per product: its greatest version. Upserting is a
union of the current snapshot and the pending rows followed by a
latest-per-key aggregation, which is idempotent (replaying the same rows
changes nothing) and independent of how rows are split into batches. It
replaces a MERGE statement, which plain Parquet does not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rules import stock_status
from shelfwise.functions.timeutil import timestamp_literal
from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.operators.clean import dedupe_per_file, drop_null_keys, fill_defaults
from shelfwise.policy import DEFAULT_POLICY, StockPolicy

# Tie-breaker between equal versions: a pending row (1) beats a stored one (0).
_SOURCE_RANK = "_from_source"


def loaded_files(table: DataFrame, column: str = "source_file") -> DataFrame:
    """Distinct files a table has absorbed: the ledger incremental loads check against."""
    return table.select(F.col(column).alias("source_file")).distinct()


def unabsorbed(rows: DataFrame, ledger: DataFrame, column: str = "source_file") -> DataFrame:
    """Rows whose file is not in the ledger (exact string match); all rows when it is empty.

    A left anti join: Spark chooses broadcast or sort-merge by the ledger's
    measured size, so a ledger that grows with the lake is never forced into
    memory.
    """
    files = ledger.select(F.col("source_file").alias(column)).distinct()
    return rows.join(files, on=column, how="left_anti")


def pending_rows(raw: DataFrame, merged_files: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Raw rows not yet merged, one per (product_id, source_file), with defaults."""
    rows = unabsorbed(drop_null_keys(raw), merged_files)
    deduped = dedupe_per_file(rows)
    return fill_defaults(deduped, policy).select(
        "product_id", "source_file", "source_pos", "stock", "price", "ingestion_time"
    )


def pending_versions(raw: DataFrame, merged_files: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Unmerged keyed raw rows with defaults, not reduced per file.

    The upsert takes each product's greatest version from them, also where a
    file was loaded twice and the second load was partial;
    :func:`pending_rows` would first pick the file's last position.
    """
    rows = unabsorbed(drop_null_keys(raw), merged_files)
    return fill_defaults(rows.select("product_id", "source_file", "source_pos", "stock", "price", "ingestion_time"), policy)


def upsert_latest(
    snapshot: DataFrame,
    source: DataFrame,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per product from the snapshot and the source: the greatest version wins.

    On equal versions the source row wins. ``action`` is ``insert`` (no
    snapshot row), ``update`` (a source row beat the stored rows) or
    ``keep``. Source rows get a fresh stock status; kept rows keep theirs.
    """
    stored = snapshot.select(
        "product_id", "stock", "price", "ingestion_time", "source_file",
        F.col("source_pos").cast("bigint").alias("source_pos"), "stock_status",
        F.lit(0).alias(_SOURCE_RANK),
    )
    fresh = source.select(
        "product_id", "stock", "price", "ingestion_time", "source_file",
        F.col("source_pos").cast("bigint").alias("source_pos"),
        stock_status("stock", policy).alias("stock_status"),
        F.lit(1).alias(_SOURCE_RANK),
    )
    both = stored.unionByName(fresh)
    best = F.max(
        F.struct(*[F.col(c) for c in (*VERSION_COLUMNS, _SOURCE_RANK, "stock", "price", "stock_status")])
    ).alias("_best")
    had_target = F.min(F.col(_SOURCE_RANK)).alias("_min_rank")
    agg = both.groupBy("product_id").agg(best, had_target)
    return agg.select(
        "product_id",
        F.col("_best.stock").alias("stock"),
        F.col("_best.price").alias("price"),
        F.col("_best.ingestion_time").alias("ingestion_time"),
        F.col("_best.source_file").alias("source_file"),
        F.col("_best.source_pos").alias("source_pos"),
        F.col("_best.stock_status").alias("stock_status"),
        F.when(F.col("_min_rank") == 1, F.lit("insert"))
        .when(F.col(f"_best.{_SOURCE_RANK}") == 1, F.lit("update"))
        .otherwise(F.lit("keep"))
        .alias("action"),
    )


def merge_counts(upserted: DataFrame, run_time) -> DataFrame:
    """One merge-history row: inserted and updated products of an upsert."""
    return upserted.agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
    ).select(timestamp_literal(run_time).alias("timestamp"), "inserted", "updated")


def rebuild_inventory(raw: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Current inventory from the whole raw table: the greatest version of each product."""
    rows = fill_defaults(drop_null_keys(raw).select("product_id", "stock", "price", *VERSION_COLUMNS), policy)
    latest = latest_by_key(rows, ["product_id"], list(VERSION_COLUMNS), ["stock", "price"])
    return latest.select(
        "product_id", "stock", "price", "ingestion_time", "source_file", "source_pos",
        stock_status("stock", policy).alias("stock_status"),
    )


def inventory_as_of(raw: DataFrame, as_of, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Inventory as it stood at ``as_of``: the rebuild over rows loaded by then.

    The time filter reaches the Parquet scan as a pushed predicate.
    """
    return rebuild_inventory(raw.where(F.col("ingestion_time") <= timestamp_literal(as_of)), policy)


def merge_rows(snapshot: DataFrame, source: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """The literal merge: update a target row when a source row of its key is strictly newer.

    Matched target rows are replaced by their source row; unmatched source
    rows are inserted, stale and equal-time ones too; unmatched target rows
    stay. When one target row matches two or more source rows, the result is
    a single row with ``error = 'MULTIPLE_MATCH'``. Copies of a target row
    are each updated or kept.
    """
    cols = ["product_id", "stock", "price", "ingestion_time", "source_file", "stock_status"]
    src = source.select(
        "product_id", "stock", "price", "ingestion_time", "source_file",
        stock_status("stock", policy).alias("stock_status"),
    )
    # The two newest source rows of a product tell whether a target row has no match, one or more,
    # and its oldest target row tells which source rows match nothing. So no two rows are paired.
    newest_first = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("ingestion_time"))
    newest = (
        src.withColumn("_turn", F.row_number().over(newest_first))
        .where(F.col("_turn") <= 2)
        .groupBy(F.col("product_id").alias("_id"))
        .agg(
            F.max(F.when(F.col("_turn") == 1, F.struct(*cols))).alias("_src"),
            F.max(F.when(F.col("_turn") == 2, F.col("ingestion_time"))).alias("_second"),
        )
    )
    target = snapshot.select(*cols)
    per_target = target.join(newest, F.col("product_id") == F.col("_id"), "left").withColumn(
        "_matches",
        F.when(F.col("ingestion_time") < F.col("_second"), 2)
        .when(F.col("ingestion_time") < F.col("_src.ingestion_time"), 1)
        .otherwise(0),
    )
    worst = F.coalesce(per_target.agg(F.max("_matches")).scalar(), F.lit(0))
    kept_or_updated = per_target.where(worst < 2).select(
        *[F.when(F.col("_matches") == 1, F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )
    oldest = target.groupBy(F.col("product_id").alias("_id")).agg(F.min("ingestion_time").alias("_oldest"))
    matches = F.coalesce(F.col("_oldest") < F.col("ingestion_time"), F.lit(False))
    inserted = src.join(oldest, F.col("product_id") == F.col("_id"), "left").where(~matches).where(worst < 2).select(*cols)
    ok = kept_or_updated.unionByName(inserted).withColumn("error", F.lit(None).cast("string"))
    failed = (
        per_target.agg(F.max("_matches").alias("_m"))
        .where(F.col("_m") >= 2)
        .select(
            *[F.lit(None).cast(snapshot.schema[c].dataType if c in snapshot.columns else "string").alias(c) for c in cols],
            F.lit("MULTIPLE_MATCH").alias("error"),
        )
    )
    return ok.unionByName(failed)
