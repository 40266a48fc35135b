"""Per-epoch output folders that make micro-batch sinks idempotent.

A ``foreachBatch`` sink writes batch ``n`` to ``<dir>/e=<n>``, overwriting
any earlier attempt of the same batch, so a batch replayed after a restart
leaves exactly one copy. Readers take the complete epoch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import list_dirs, path_exists


def epoch_dir(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/e={epoch:012d}"


def complete_epochs(spark: SparkSession, base: str) -> list[int]:
    """Epoch numbers whose folder holds a finished write."""
    out = []
    for d in list_dirs(spark, base):
        if d.startswith("e=") and path_exists(spark, f"{base}/{d}/_SUCCESS"):
            out.append(int(d[2:]))
    return sorted(out)


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_dir(base, epoch))


def read_epochs(spark: SparkSession, base: str, schema: str | None = None, below: int | None = None) -> DataFrame | None:
    """All complete epoch outputs (optionally those before ``below``) as one DataFrame."""
    epochs = [e for e in complete_epochs(spark, base) if below is None or e < below]
    if not epochs:
        return None
    return spark.read.parquet(*[epoch_dir(base, e) for e in epochs])


def latest_epoch(spark: SparkSession, base: str, below: int | None = None) -> DataFrame | None:
    """The newest complete epoch output (optionally the newest before ``below``)."""
    epochs = [e for e in complete_epochs(spark, base) if below is None or e < below]
    if not epochs:
        return None
    return spark.read.parquet(epoch_dir(base, epochs[-1]))
