"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from shelfwise.plans import queries
from shelfwise.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_root, duck

SQL = reference_sql()
ORDERED = {"low_stock_detail": ("stock", "product_id"), "category_stock_summary": ("total_stock", "category")}
SCALES = ("sf0.001", "odd", "sf0.01")


def test_literal_merge_success_branch(spark, tmp_path):
    """With one pending file no target row can match twice, so the literal merge succeeds."""
    from pyspark.sql import functions as F

    from shelfwise.plans.feed_tables import read_table

    src = f"{data_root()}/sf0.01"
    out = str(tmp_path)
    raw = read_table(spark, src, "raw_products")
    newest = raw.agg(F.max_by("source_file", "ingestion_time")).first()[0]
    ledger = raw.select("source_file").distinct().where(F.col("source_file") != newest).select(
        "source_file", F.current_timestamp().alias("merged_at"), F.lit("r").alias("run_id"))
    for name in ("feed_files", "raw_products", "stock_snapshot", "run_audit"):
        read_table(spark, src, name).write.parquet(f"{out}/{name}.parquet")
    ledger.write.parquet(f"{out}/merged_files.parquet")
    got = queries.merge_rows(spark, out).collect()
    assert all(r.error is None for r in got) and len(got) > 1
    assert_same_rows(got, duck(out).sql(SQL["merge_rows"]).fetchall())
