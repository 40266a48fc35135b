"""Paged feed fetch: product pages requested on the executors, one landed file per page."""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import ensure_checkpoint_dir


def page_requests(spark: SparkSession, base_url: str, total: int, limit: int) -> DataFrame:
    """One request per page of a ``limit``/``skip`` paged endpoint, built on the executors."""
    sep = "&" if "?" in base_url else "?"
    return spark.range(0, total, limit).select(
        F.concat(F.lit(f"{base_url}{sep}limit={limit}&skip="), F.col("id").cast("string")).alias("url")
    )


def _fetch(url: str, timeout: float, retries: int) -> tuple[str | None, str | None]:
    last = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8"), None
        except Exception as exc:  # reported per page; the job decides what to do with failures
            last = f"{type(exc).__name__}: {exc}"
            time.sleep(min(2**attempt * 0.1, 2.0))
    return None, last


def fetch_pages(requests: DataFrame, timeout: float = 30.0, retries: int = 2) -> DataFrame:
    """``(url, body, error, fetched_at)`` per request, fetched in Arrow batches on the executors.

    The fetch code is shipped with the task (pickled by value), so executors
    need no copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            got = [_fetch(u, timeout, retries) for u in pdf["url"]]
            yield pd.DataFrame(
                {
                    "url": pdf["url"],
                    "body": [g[0] for g in got],
                    "error": [g[1] for g in got],
                    "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                }
            )

    return requests.mapInPandas(run, "url string, body string, error string, fetched_at timestamp")


def land_pages(pages: DataFrame, landing_dir: str) -> DataFrame:
    """Writes each fetched page as its own uniquely named file under ``dt=<fetch date>``.

    ``maxRecordsPerFile`` 1 gives one document per file (a multi-line JSON
    reader only reads the first document of a file); Spark's part-file names
    carry the job's UUID, so names never collide across runs.

    Returns ``(url, landed, error)`` for every request, failed ones included.
    The pages are kept in the checkpoint folder, so each is fetched once.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.checkpoint(eager=True)
    ok = pages.where(F.col("body").isNotNull()).select(
        "body", F.date_format("fetched_at", "yyyy-MM-dd").alias("dt")
    )
    ok.write.mode("append").option("maxRecordsPerFile", 1).partitionBy("dt").text(landing_dir)
    return pages.select("url", F.col("body").isNotNull().alias("landed"), "error")
