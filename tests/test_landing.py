"""Awkward landed files: what parsing, typing, classification and the raw load do with them.

All file contents below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from shelfwise.plans.bronze import bronze_load, bronze_load_folder
from shelfwise.sources.landing import list_landing, read_landing
from shelfwise.sources.tables import LakeStore
from shelfwise.streaming.ingest import landing_stream

BIG_ID = 9007199254740993  # 2^53 + 1: a double would round it

FILES = {
    "ok.json": '{"products": [{"id": 1, "title": "Kettle", "category": "kitchen", "brand": "Acme", '
               '"price": 24.5, "stock": 3, "weight": 2}, null, '
               '{"id": "2", "stock": "12", "weight": 3.7, "price": "12.50", "title": "Caf\\u00e9"}, '
               '{"id": %d, "stock": "abc", "weight": -3.7, "price": "n/a"}], "total": 3}' % BIG_ID,
    "pretty.json": '{\n  "products": [\n    {\n      "id": 7,\n      "title": "Café",\n      "stock": "",\n'
                   '      "warehouse": {"code": "W1", "bin": 4}\n    }\n  ]\n}',
    "empty.json": '{"products": [], "total": 0, "skip": 0, "limit": 30}',
    "array.json": '[{"id": 5, "stock": 1}]',
    "message.json": '{"message": "upstream returned no catalogue page", "total": 0}',
    "truncated.json": '{"products": [{"id": 8, "title": "Bro',
    "with space.json": '{"products": [{"id": 9, "stock": 0}]}',
}


@pytest.fixture(scope="module")
def landing_dir():
    d = tempfile.mkdtemp(prefix="shelfwise-landing-")
    os.makedirs(f"{d}/dt=2025-09-01")
    for name, body in FILES.items():
        with open(f"{d}/dt=2025-09-01/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    return d


def _by_name(rows, key="file_path"):
    return {getattr(r, key).rsplit("/", 1)[-1]: r for r in rows}


def test_raw_load_skips_loaded_files_and_reruns_cleanly(spark, landing_dir):
    store = LakeStore.fresh(spark, "test-bronze")
    first = bronze_load_folder(spark, landing_dir, store, "2025-09-02 00:00:00")
    assert first.rows_written == 6 and first.wrote
    files = {r.source_file for r in first.rows.select("source_file").distinct().collect()}
    assert any(f.endswith("with%20space.json") for f in files)
    again = bronze_load_folder(spark, landing_dir, store, "2025-09-03 00:00:00")
    assert again.rows_written == 0 and not again.wrote
    assert store.read("bronze", "raw_products").count() == 6


def test_rewritten_path_is_ignored(spark, landing_dir):
    listing = read_landing(spark, landing_dir)
    store = LakeStore.fresh(spark, "test-rewrite")
    loaded = listing.selectExpr("file_path AS source_file")
    rewritten = listing.selectExpr("file_path", "modified_at", "size_bytes", "'{\"products\": [{\"id\": 99}]}' AS body")
    result = bronze_load(rewritten, loaded, store)
    assert result.rows_written == 0 and not result.wrote


def test_many_files_are_listed_in_few_tasks(spark):
    """Sixty made-up pages, each in a folder of its own."""
    landing = tempfile.mkdtemp(prefix="shelfwise-many-")
    for i in range(60):
        os.makedirs(f"{landing}/p{i}")
        with open(f"{landing}/p{i}/page.json", "w", encoding="utf-8") as fh:
            fh.write('{"products": [{"id": 1}]}')
    context = spark.sparkContext
    context.setJobGroup("listing", "lists the pages")
    try:
        listing = list_landing(spark, landing)
        landing_stream(spark, f"{landing}/*/*.json")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 2 * context.defaultParallelism
    assert listing.count() == 60
