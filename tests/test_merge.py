"""Merge scenarios: the literal merge and the versioned upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.merge import merge_rows, upsert_latest
from tests.helpers import T1, T2, T3, pending, snapshot

# (name, target rows, source rows, literal result, upsert result); rows are (id, stock, time).
SCENARIOS = [
    ("new_key", [(1, 5, T1)], [(2, 7, T2, "b")], [(1, 5, T1), (2, 7, T2)], [(1, 5, T1), (2, 7, T2)]),
    ("newer_row", [(1, 5, T1)], [(1, 7, T2, "b")], [(1, 7, T2)], [(1, 7, T2)]),
    ("empty_source", [(1, 5, T1)], [], [(1, 5, T1)], [(1, 5, T1)]),
    ("stale_row", [(1, 5, T2)], [(1, 7, T1, "b")], [(1, 5, T2), (1, 7, T1)], [(1, 5, T2)]),
    ("exact_replay", [(1, 5, T1)], [(1, 5, T1, "a.json")], [(1, 5, T1), (1, 5, T1)], [(1, 5, T1)]),
    ("two_inserts", [], [(1, 7, T2, "b"), (1, 9, T3, "c")], [(1, 7, T2), (1, 9, T3)], [(1, 9, T3)]),
]


def _triples(rows):
    return sorted((r.product_id, r.stock, r.ingestion_time) for r in rows)


@pytest.mark.parametrize("name,target,source,literal,latest", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_scenarios(spark, name, target, source, literal, latest):
    t, s = snapshot(spark, target), pending(spark, source)
    lit_rows = merge_rows(t, s).collect()
    assert all(r.error is None for r in lit_rows)
    assert _triples(lit_rows) == sorted(literal)
    assert _triples(upsert_latest(t, s).collect()) == sorted(latest)


def test_two_updates_fail_literal_and_resolve_upsert(spark):
    t = snapshot(spark, [(1, 5, T1)])
    s = pending(spark, [(1, 7, T2, "b"), (1, 9, T3, "c")])
    rows = merge_rows(t, s).collect()
    assert len(rows) == 1 and rows[0].error == "MULTIPLE_MATCH" and rows[0].product_id is None
    assert _triples(upsert_latest(t, s).collect()) == [(1, 9, T3)]


def test_first_load_actions_and_idempotence(spark):
    t = snapshot(spark, [(1, 5, T1), (2, 50, T1)])
    s = pending(spark, [(1, 7, T2, "b"), (3, 1, T2, "b"), (2, 40, T1, "0-older-name")])
    once = upsert_latest(t, s)
    actions = {r.product_id: r.action for r in once.collect()}
    assert actions == {1: "update", 2: "keep", 3: "insert"}
    stored = once.drop("action")
    twice = upsert_latest(stored, s).drop("action")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, stored.collect()))


def test_equal_version_prefers_source_and_recomputes_status(spark):
    # The stored row claims Normal for stock 5; the equal-version source row wins and says Low.
    t = spark.createDataFrame([(1, 5, 1.0, T1, "a.json", 3, "Normal")], snapshot(spark, []).schema)
    s = pending(spark, [(1, 5, T1, "a.json", 3)])
    row = upsert_latest(t, s).collect()[0]
    assert row.stock_status == "Low" and row.action == "update"


def test_null_position_is_lowest(spark):
    t = spark.createDataFrame([(1, 5, 1.0, T1, "a.json", None, "Low")], snapshot(spark, []).schema)
    s = pending(spark, [(1, 8, T1, "a.json", 0)])
    assert upsert_latest(t, s).collect()[0].stock == 8


def test_a_product_with_very_many_rows_is_not_paired_with_itself(spark):
    """Made-up rows of one product, 200,000 on either side: 20 thousand million pairs if they were joined."""
    n = 200_000
    times = "timestamp'2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, {})"
    rows = spark.range(n).selectExpr("1L AS product_id", "id AS stock", "1.0D AS price", f"{times.format('id')} AS ingestion_time", "'a.json' AS source_file", "id AS source_pos", "'Low' AS stock_status")
    stale = rows.withColumn("ingestion_time", F.expr(f"ingestion_time - interval {n} seconds"))
    assert [r.error for r in merge_rows(rows, rows).collect()] == ["MULTIPLE_MATCH"]
    assert merge_rows(rows, stale).count() == 2 * n
