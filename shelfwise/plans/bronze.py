"""Bronze: incremental raw load of landed feed pages.

A load is all or nothing. Its rows and its entries in the ledger of loaded
files are first written where no reader sees them, and then appear by one
rename each, the rows first. A load that stopped before that leaves no trace
in the tables and is done again; one that stopped between the two renames is
finished by the next run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timeutil import timestamp_literal
from shelfwise.operators.merge import unabsorbed
from shelfwise.policy import DEFAULT_RUN_TIME
from shelfwise.schemas import RAW_SCHEMA
from shelfwise.sources.landing import list_landing, raw_rows, read_landing
from shelfwise.sources.tables import LakeStore, ensure_checkpoint_dir

RAW_LAYER, RAW_TABLE, LEDGER_TABLE = "bronze", "raw_products", "loaded_files"


@dataclass
class BronzeResult:
    rows: DataFrame
    rows_written: int
    wrote: bool


def new_landing_files(landing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Landed files whose path the raw table does not hold yet.

    Paths are compared as exact strings: a loaded path rewritten with new
    content is not new.
    """
    return unabsorbed(landing, loaded, column="file_path")


def load_new_rows(landing: DataFrame, loaded: DataFrame, run_time=DEFAULT_RUN_TIME, all_fields: bool = False) -> DataFrame:
    """Raw rows of the new landed files (lazy).

    A path that is listed twice is a copy. The element rows are
    de-duplicated, so no file body goes through a shuffle for it.
    """
    return raw_rows(new_landing_files(landing, loaded), run_time, all_fields).dropDuplicates(["source_file", "source_pos"])


def store_load(rows: DataFrame, files: DataFrame, store: LakeStore) -> BronzeResult:
    """Appends a load: its rows, and one ledger entry (source_file, ingestion_time, rows) for each of ``files``.

    The rows are checkpointed to the shared checkpoint folder once, so the
    emptiness check, the append and the returned rows all read the same
    batch, and an executor lost after the checkpoint does not re-parse any
    file. Files without rows are entered too, so that they are read once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    ledger = files.join(counts, "source_file", "left").select("source_file", "ingestion_time", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    if n == 0:
        store.append(ledger, RAW_LAYER, LEDGER_TABLE)
        return BronzeResult(rows, 0, False)
    part = store.stage(rows, RAW_LAYER, RAW_TABLE)
    store.stage(ledger, RAW_LAYER, LEDGER_TABLE, part)
    store.publish(RAW_LAYER, RAW_TABLE, part, rows.schema)
    store.publish(RAW_LAYER, LEDGER_TABLE, part, ledger.schema)
    return BronzeResult(rows, n, True)


def bronze_load(
    landing: DataFrame,
    loaded: DataFrame,
    store: LakeStore,
    run_time=DEFAULT_RUN_TIME,
    all_fields: bool = False,
) -> BronzeResult:
    """Appends the rows of new landed files to the raw table and registers it.

    When no row is new, the raw table is not written. With ``all_fields`` the
    rows also hold the fields that have no column of their own.
    """
    rows = load_new_rows(landing, loaded, run_time, all_fields)
    files = new_landing_files(landing.select("file_path"), loaded).distinct()
    files = files.select(F.col("file_path").alias("source_file"), timestamp_literal(run_time).alias("ingestion_time"))
    return store_load(rows, files, store)


def finish_loads(store: LakeStore) -> None:
    """Enters the files of a load that stopped after its rows had appeared."""
    for part in store.staged_parts(RAW_LAYER, LEDGER_TABLE):
        if store.has_part(RAW_LAYER, RAW_TABLE, part):
            store.publish(RAW_LAYER, LEDGER_TABLE, part)


def loaded_ledger(store: LakeStore) -> DataFrame | None:
    """The store's ledger of loaded files, or None before the first load; a load that stopped half way is finished first."""
    finish_loads(store)
    return store.read_appended(RAW_LAYER, LEDGER_TABLE)


_GLOB_CHARS = "\\[]{}*?"


def _readable_path(uri: str) -> str:
    """A listed (URL-encoded) file URI as a path the file reader takes literally."""
    from urllib.parse import unquote

    plain = unquote(uri)
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in plain)


def read_listed(spark: SparkSession, listing: DataFrame) -> DataFrame | None:
    """The landed files of a listing with their bodies, or None when it is empty.

    Only the names of these files reach the driver, as in any file listing.
    """
    paths = [_readable_path(r.file_path) for r in listing.select("file_path").distinct().collect()]
    return read_landing(spark, paths) if paths else None


def bronze_load_folder(
    spark: SparkSession,
    landing_dir: str,
    store: LakeStore,
    run_time=DEFAULT_RUN_TIME,
    glob: str = "*.json",
    all_fields: bool = True,
) -> BronzeResult:
    """The raw load over a landing folder; already loaded files are never read.

    The folder is listed without reading content, the listing is anti-joined
    with the ledger of loaded files, and only the new files are read.
    """
    existing = loaded_ledger(store)
    listing = list_landing(spark, landing_dir, glob)
    if existing is not None:
        listing = unabsorbed(listing, existing.select("source_file"), column="file_path")
    landing = read_listed(spark, listing)
    if landing is None:
        return BronzeResult(spark.createDataFrame([], RAW_SCHEMA), 0, False)
    files = listing.select(F.col("file_path").alias("source_file"), timestamp_literal(run_time).alias("ingestion_time"))
    rows = raw_rows(landing, run_time, all_fields).dropDuplicates(["source_file", "source_pos"])
    return store_load(rows, files.distinct(), store)
