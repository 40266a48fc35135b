"""Rewrites the raw table by load day, so that scans stay fast as small files pile up."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.timeutil import utc_date
from shelfwise.plans.bronze import RAW_LAYER, RAW_TABLE, finish_loads
from shelfwise.sources.tables import LakeStore

DAY = "load_day"


class CountMismatch(RuntimeError):
    """The rewritten table does not hold the rows of the old one."""


@dataclass
class Compaction:
    """The new copy, divided by ``load_day``, and the figures of each day."""

    rows: DataFrame
    report: DataFrame


def _per_day(raw: DataFrame) -> DataFrame:
    return raw.groupBy(utc_date("ingestion_time").alias(DAY)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_file").alias("source_files"),
        F.countDistinct("product_id").alias("products"),
        F.coalesce(F.sum("stock"), F.lit(0)).alias("units"),
    )


def compact_raw_table(store: LakeStore, raw: DataFrame | None = None) -> Compaction:
    """Writes a new copy of the raw table with each row once, then lets it take the table's place.

    Rows that are equal in all columns, as a repeated append leaves them, are
    kept once. Files are written by day in the size that the session advises
    for partitions, and a large day is dealt to several tasks. The old files
    stay readable, and stay after the switch, which happens only when the new
    copy has been counted: the copies of all its rows must add up to the old
    table. No load may run meanwhile. ``raw`` is the table, if it is not the
    store's own.
    """
    if raw is None:
        finish_loads(store)
        raw = store.read_appended(RAW_LAYER, RAW_TABLE)
    counted = Observation("compacted_rows")
    # Repeats are rare, so rows are dealt out before they are grouped: a task that reads a
    # well-compressed file would else hold all of its rows at once to find few of them.
    dealt_out = raw.repartition("ingestion_time", "source_file", "source_pos")
    once = dealt_out.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    once = once.observe(counted, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_copies"), F.lit(0)).alias("copies"))
    dealt = once.drop("_copies").withColumn(DAY, utc_date("ingestion_time")).hint("rebalance", DAY)
    part = store.stage(dealt, RAW_LAYER, RAW_TABLE, partition_by=DAY)

    spark = store.spark
    written = spark.read.schema(raw.schema).option("recursiveFileLookup", "true").parquet(store.staged_path(RAW_LAYER, RAW_TABLE, part)).count()
    before = raw.count()
    if (written, before) != (counted.get["rows"], counted.get["copies"]):
        raise CountMismatch(f"{written} rows written of {counted.get['rows']}, which stand for {counted.get['copies']} of {before}")
    path = store.replace_appended(RAW_LAYER, RAW_TABLE, part, raw.schema)

    rows = spark.read.schema(T.StructType([*raw.schema, T.StructField(DAY, T.DateType())])).parquet(path)
    old = raw.groupBy(utc_date("ingestion_time").alias(DAY)).agg(F.count(F.lit(1)).alias("_before"))
    report = _per_day(rows).join(old, DAY).withColumn("removed_rows", F.col("_before") - F.col("rows")).drop("_before")
    return Compaction(rows, report)
