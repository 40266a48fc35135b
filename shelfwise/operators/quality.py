"""Data-quality checks on the raw table, the snapshot and the merge ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rules import stock_status
from shelfwise.functions.timeutil import utc_date
from shelfwise.functions.versions import VERSION_COLUMNS, latest_by_key
from shelfwise.policy import DEFAULT_POLICY, StockPolicy


def loaded_files_report(raw: DataFrame) -> DataFrame:
    """Per raw file: rows, first load time and how many loads wrote it."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingestion_time").alias("first_ingestion_time"),
        F.countDistinct("ingestion_time").alias("loads"),
    )


def feed_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw file, counts of the defects the cleaning rules absorb.

    ``repeated_products`` needs a distinct count per file; it is computed as
    rows minus (product, file) groups from a first aggregation, so one file's
    hot product never blows up a distinct set.
    """
    per_key = raw.groupBy("source_file", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("stock").isNull()).alias("null_stock"),
        F.count_if(F.col("stock") < 0).alias("negative_stock"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") == 0.0).alias("zero_price"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("brand") == "").alias("empty_brand"),
    )
    return per_key.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_product_id"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("null_stock", "negative_stock", "null_price", "zero_price", "null_title", "null_category", "empty_brand")],
        F.count_if(F.col("product_id").isNotNull()).alias("_products"),
    ).select(
        "source_file", "rows", "null_product_id", "null_stock", "negative_stock", "null_price",
        "zero_price", "null_title", "null_category", "empty_brand",
        (F.col("rows") - F.col("_products")).alias("repeated_products"),
    )


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Per (file, load), rows appended more than once and the extra copies they make.

    Rows are grouped by their version key plus a 64-bit hash of every column
    (lists and structs as JSON), so copies are found without moving whole
    rows through the shuffle. The hash skips nulls, so it also takes which
    columns are null.
    """
    values = [F.to_json(F.struct(c)) if kind.startswith(("array", "struct", "map")) else F.col(c) for c, kind in raw.dtypes]
    row_hash = F.xxhash64(*values, *[F.col(c).isNull() for c in raw.columns])
    groups = raw.groupBy("source_file", "ingestion_time", "source_pos", row_hash.alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return groups.groupBy("source_file", "ingestion_time").agg(
        F.count_if(F.col("_n") > 1).alias("duplicated_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("extra_copies"),
    ).where(F.col("duplicated_rows") > 0)


# Unicode-aware trim: white space at either end, as Java's \s with UNICODE_CHARACTER_CLASS.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def category_variants(raw: DataFrame) -> DataFrame:
    """Category spellings that differ only in case or surrounding white space."""
    spellings = raw.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("group_key", F.lower(F.regexp_replace("category", _EDGE_SPACE, "")))
    n = F.count(F.lit(1)).over(Window.partitionBy("group_key"))
    return spellings.withColumn("_k", n).where(F.col("_k") >= 2).select(
        "group_key", F.col("category").alias("spelling"), "rows"
    )


def snapshot_consistency_check(snapshot: DataFrame, policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Products whose snapshot rows repeat or whose stored status disagrees with stock."""
    cols = snapshot.columns
    exact = snapshot.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    bad = (F.col("stock_status") != stock_status("stock", policy)).cast("bigint")
    per_version = exact.groupBy("product_id", *VERSION_COLUMNS).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(bad * F.col("_n")).alias("_bad"),
    )
    out = per_version.groupBy("product_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("exact_duplicates"),
        F.sum("_bad").cast("bigint").alias("bad_status"),
    )
    return out.where((F.col("rows") > 1) | (F.col("bad_status") > 0))


_DT_SEGMENT = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def late_file_report(raw: DataFrame) -> DataFrame:
    """Raw files loaded on a later UTC day than the ``dt=`` date in their path."""
    per_file = raw.groupBy("source_file").agg(
        F.min("ingestion_time").alias("_first"), F.count(F.lit(1)).alias("rows")
    )
    path_date = F.regexp_extract("source_file", _DT_SEGMENT, 1).try_cast("date")
    out = per_file.select(
        "source_file", path_date.alias("path_date"), utc_date("_first").alias("loaded_date"), "rows"
    )
    return out.where(F.col("path_date") < F.col("loaded_date")).select(
        "source_file", "path_date", "loaded_date",
        F.datediff("loaded_date", "path_date").cast("int").alias("lag_days"), "rows",
    )


def ledger_reconciliation(raw: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Each file of the raw table or the merge ledger: merged, pending or orphan."""
    r = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    m = merged_files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("merges"), F.max("merged_at").alias("last_merged_at")
    )
    both = r.join(m, "source_file", "full_outer")
    state = (
        F.when(F.col("raw_rows").isNotNull() & F.col("merges").isNotNull(), F.lit("merged"))
        .when(F.col("raw_rows").isNotNull(), F.lit("pending"))
        .otherwise(F.lit("orphan"))
    )
    return both.select(
        "source_file", state.alias("state"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("merges", F.lit(0)).cast("bigint").alias("merges"),
        "last_merged_at",
    )


def replayed_files(merged_files: DataFrame) -> DataFrame:
    """Files the inventory merge absorbed two or more times."""
    return merged_files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("merges"),
        F.countDistinct("run_id").alias("runs"),
        F.min("merged_at").alias("first_merged_at"),
        F.max("merged_at").alias("last_merged_at"),
    ).where(F.col("merges") >= 2)


def stale_pending_rows(pending: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Pending rows no newer than the snapshot's version of their product."""
    current = latest_by_key(snapshot, ["product_id"], list(VERSION_COLUMNS), [])
    cur = current.select("product_id", F.col("ingestion_time").alias("snapshot_time"))
    joined = pending.select("product_id", "source_file", "ingestion_time").join(cur, "product_id")
    stale = joined.where(F.col("ingestion_time") <= F.col("snapshot_time"))
    return stale.select(
        "product_id", "source_file", "ingestion_time", "snapshot_time",
        F.when(F.col("ingestion_time") < F.col("snapshot_time"), F.lit("older"))
        .otherwise(F.lit("same_time")).alias("relation"),
    )


def snapshot_drift(snapshot: DataFrame, raw: DataFrame, merged_files: DataFrame,
                   policy: StockPolicy = DEFAULT_POLICY) -> DataFrame:
    """Products whose stored snapshot disagrees with a rebuild from the merged raw files.

    The rebuild takes each product's greatest version among raw rows of files
    the ledger says were merged; the snapshot's current row is its greatest
    stored version. ``issue`` is ``missing_in_snapshot``, ``missing_in_raw``,
    ``stale`` (the snapshot is older than the merged raw rows),
    ``ahead_of_ledger`` (newer than any merged raw row) or ``value_mismatch``
    (same version, different stock or price).
    """
    from shelfwise.operators.merge import rebuild_inventory

    merged = raw.join(merged_files.select("source_file").distinct(), "source_file", "left_semi")
    rebuilt = rebuild_inventory(merged, policy).select(
        "product_id", F.struct(*VERSION_COLUMNS).alias("rv"),
        F.col("stock").alias("rebuilt_stock"), F.col("price").alias("rebuilt_price"),
    )
    stored = latest_by_key(snapshot, ["product_id"], list(VERSION_COLUMNS), ["stock", "price"]).select(
        "product_id", F.struct(*VERSION_COLUMNS).alias("sv"),
        F.col("stock").alias("snapshot_stock"), F.col("price").alias("snapshot_price"),
    )
    j = stored.join(rebuilt, "product_id", "full_outer")
    # Rows stored before positions were recorded have none; such a row is
    # compared by load time and file only.
    sv = F.struct(
        F.col("sv.ingestion_time"), F.col("sv.source_file"),
        F.coalesce(F.col("sv.source_pos"), F.col("rv.source_pos")),
    )
    rv = F.struct(F.col("rv.ingestion_time"), F.col("rv.source_file"), F.col("rv.source_pos"))
    issue = (
        F.when(F.col("sv").isNull(), F.lit("missing_in_snapshot"))
        .when(F.col("rv").isNull(), F.lit("missing_in_raw"))
        .when(sv < rv, F.lit("stale"))
        .when(sv > rv, F.lit("ahead_of_ledger"))
        .when(~(F.col("snapshot_stock").eqNullSafe(F.col("rebuilt_stock")))
              | ~(F.col("snapshot_price").eqNullSafe(F.col("rebuilt_price"))), F.lit("value_mismatch"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "product_id", "issue",
        F.col("sv.ingestion_time").alias("snapshot_time"), F.col("rv.ingestion_time").alias("rebuilt_time"),
        "snapshot_stock", "rebuilt_stock",
    )
