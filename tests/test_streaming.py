"""Streaming jobs on handmade inputs: resumable file stream, idempotent upsert, state totals.

All file contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta


from shelfwise.streaming import ingest, monitor, totals, upsert
from tests.helpers import SNAPSHOT_SCHEMA

RAW = "product_id bigint, title string, category string, brand string, price double, stock bigint, " \
      "ingestion_time timestamp, source_file string, source_pos bigint"


def _write(folder: str, name: str, body: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(body)


def test_file_stream_resumes_without_reloading(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/raw", f"{root}/ckpt"
    _write(landing, "a.json", '{"products": [{"id": 1, "stock": 5}, {"id": 2, "stock": "7"}]}')
    _write(landing, "old.json", '{"products": [{"id": 9, "stock": 1}]}')
    loaded = spark.createDataFrame([(f"file:{landing}/old.json",)], "source_file string")
    ingest.start_raw_stream(spark, f"{landing}/*.json", loaded, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).select("product_id", "stock").collect()
    assert sorted(map(tuple, first)) == [(1, 5), (2, 7)]
    # A new file arrives and a loaded one is rewritten; the restarted stream loads only the new one.
    _write(landing, "b.json", '{"products": [{"id": 3, "stock": 0}]}')
    _write(landing, "a.json", '{"products": [{"id": 1, "stock": 500}]}')
    ingest.start_raw_stream(spark, f"{landing}/*.json", loaded, sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).select("product_id", "stock").collect()
    assert sorted(map(tuple, rows)) == [(1, 5), (2, 7), (3, 0)]


def test_upsert_stream_is_split_independent_and_replay_safe(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-upsert-")
    t0 = datetime(2025, 9, 1)
    rows = [(p, f"p{p}", "c", "b", 1.0, s, t0 + timedelta(days=d), f"f{d}.json", pos)
            for p, s, d, pos in [(1, 5, 0, 0), (1, 50, 2, 0), (2, 8, 1, 1), (1, 60, 2, 3), (3, None, 1, 0)]]
    df = spark.createDataFrame(rows, RAW)
    df.limit(2).write.parquet(f"{root}/src/part1")
    df.write.parquet(f"{root}/src/part2")  # every row again: a replayed batch
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src/*")
    start = spark.createDataFrame([(2, 99, 1.0, t0, "f0.json", 0, "Normal")], SNAPSHOT_SCHEMA)
    upsert.start_upsert_stream(stream, start, f"{root}/inv", f"{root}/ckpt").awaitTermination()
    got = {r.product_id: (r.stock, r.stock_status) for r in upsert.current_inventory(spark, f"{root}/inv", start).collect()}
    assert got == {1: (60, "Normal"), 2: (8, "Low"), 3: (0, "Low")}


def test_state_totals_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-totals-")
    t0 = datetime(2025, 9, 1)
    rows = [(p, "t", c, "b", 1.0, s, t0 + timedelta(days=d), f"f{d}.json", 0)
            for p, c, s, d in [(1, "a", 5, 0), (1, "b", 50, 1), (2, "a", 3, 0), (3, None, 200, 2), (2, "a", 30, 3)]]
    df = spark.createDataFrame(rows, RAW)
    df.repartition(3).write.parquet(f"{root}/src")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
    totals.start_product_state_stream(stream, f"{root}/changes", f"{root}/ckpt").awaitTermination()
    got = sorted(map(tuple, totals.totals_from_changes(spark, f"{root}/changes").collect()))
    assert got == sorted(map(tuple, totals.totals_batch(df).collect()))
    assert got == [("Uncategorized", 1, 200, 0), ("a", 1, 30, 0), ("b", 1, 50, 0)]


def test_landing_monitor_hours(spark):
    root = tempfile.mkdtemp(prefix="shelfwise-monitor-")
    t = datetime(2025, 12, 1, 10, 15)
    listing = spark.createDataFrame(
        [("file:/l/a.json", t, 10, '{"products": [{"id": 1}, null]}'),
         ("file:/l/a.json", t, 10, '{"products": [{"id": 1}, null]}'),
         ("file:/l/b.json", t + timedelta(minutes=30), 5, '{"products": []}'),
         ("file:/l/c.json", t + timedelta(hours=2), 5, '{"products": [{"id": 2}]}')],
        "file_path string, modified_at timestamp, size_bytes bigint, body string",
    )
    listing.coalesce(1).write.parquet(f"{root}/src")
    stream = spark.readStream.schema(listing.schema).parquet(f"{root}/src")
    monitor.start_landing_monitor(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = sorted(map(tuple, monitor.hourly_landing(spark, f"{root}/out").orderBy("window_start").collect()))
    assert got == [(datetime(2025, 12, 1, 10), 2, 2, 1), (datetime(2025, 12, 1, 12), 1, 1, 0)]


def test_stream_and_batch_rows_agree(spark):
    from shelfwise.sources.landing import raw_rows, read_landing

    root = tempfile.mkdtemp(prefix="shelfwise-agree-")
    landing = f"{root}/landing"
    _write(landing, "x.json", '{"products": [{"id": 4, "stock": 3.9, "price": "2.5"}, null]}')
    empty = spark.createDataFrame([], "source_file string")
    ingest.start_raw_stream(spark, f"{landing}/*.json", empty, f"{root}/raw", f"{root}/ckpt").awaitTermination()
    cols = ["product_id", "stock", "price", "source_file", "source_pos"]
    streamed = sorted(map(tuple, spark.read.parquet(f"{root}/raw").select(*cols).collect()), key=repr)
    batch = sorted(map(tuple, raw_rows(read_landing(spark, landing), "2026-01-01 00:00:00").select(*cols).collect()),
                   key=repr)
    assert streamed == batch
