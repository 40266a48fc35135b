"""Laws stated by the query definitions, checked on the feed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import queries
from shelfwise.plans.feed_tables import read_table
from tests.conftest import assert_same_rows, data_root

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_category_totals_add_up(spark, scale):
    d = f"{data_root()}/{scale}"
    summary = queries.category_stock_summary(spark, d).agg(F.sum("total_stock")).first()[0]
    joined = queries.product_inventory_join(spark, d).agg(F.sum("stock")).first()[0]
    assert summary == joined


@pytest.mark.parametrize("scale", SCALES)
def test_as_of_after_last_load_is_the_rebuild(spark, scale):
    d = f"{data_root()}/{scale}"
    last = read_table(spark, d, "raw_products").agg(F.max("ingestion_time")).first()[0]
    as_of = queries.inventory_as_of(spark, d, as_of=last.isoformat(sep=" "))
    rebuilt = queries.inventory_rebuild(spark, d).drop("source_pos")
    assert_same_rows(as_of.collect(), rebuilt.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_replay_counts(spark, scale):
    d = f"{data_root()}/{scale}"
    rows = queries.run_replay(spark, d).orderBy("ingestion_time").collect()
    keys = read_table(spark, d, "raw_products").where("product_id IS NOT NULL").select("product_id").distinct().count()
    assert sum(r.inserted for r in rows) == keys
    sizes = [r.inventory_size for r in rows]
    assert sizes == sorted(sizes) and sizes[-1] == keys


@pytest.mark.parametrize("scale", SCALES)
def test_merge_history_arithmetic(spark, scale):
    d = f"{data_root()}/{scale}"
    h = queries.merge_history(spark, d).first()
    before = read_table(spark, d, "stock_snapshot").select("product_id").distinct().count()
    after = queries.upsert_latest(spark, d).count()
    assert h.inserted + before == after


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_replay_changes_nothing(spark, scale):
    from shelfwise.operators.merge import pending_rows, upsert_latest

    d = f"{data_root()}/{scale}"
    raw, merged = read_table(spark, d, "raw_products"), read_table(spark, d, "merged_files")
    once = upsert_latest(read_table(spark, d, "stock_snapshot"), pending_rows(raw, merged)).drop("action")
    twice = upsert_latest(once, pending_rows(raw, merged)).drop("action")
    assert_same_rows(twice.collect(), once.collect())
