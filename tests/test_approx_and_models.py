"""Queries without reference SQL: sketches against exact answers, models on handmade series."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast, sketches
from shelfwise.plans import queries
from shelfwise.plans.feed_tables import read_table
from tests.conftest import data_root

RAW = ("product_id bigint, title string, category string, brand string, price double, stock bigint, "
       "ingestion_time timestamp, source_file string, source_pos bigint")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, scale):
    d = f"{data_root()}/{scale}"
    raw = read_table(spark, d, "raw_products")
    keyed = raw.where("product_id IS NOT NULL")
    exact = {r.category: r.n for r in keyed.groupBy("category").agg(F.countDistinct("product_id").alias("n")).collect()}
    approx = {r.category: r.approx_products for r in queries.approx_distinct_products(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    n = keyed.count()
    counts = {r.product_id: r.c for r in keyed.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {r.product_id: r for r in queries.approx_heavy_products(spark, d).collect()}
    assert all(pid in heavy for pid, c in counts.items() if c >= 0.02 * n)
    assert all(counts[pid] >= 0.01 * n for pid in heavy)
    assert all(abs(r.approx_rows - counts[pid]) <= 0.05 * counts[pid] for pid, r in heavy.items())

    joined = queries.product_inventory_join(spark, d)
    prices = {}
    for r in joined.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in queries.approx_price_quantiles(spark, d).collect():
        xs = sorted(prices[r.category])
        assert r.rows == len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            def rank(p):
                return xs[min(len(xs) - 1, max(0, -(-int(p * len(xs) * 1000) // 1000) - 1))]
            lo, hi, exact_q = rank(max(q - 0.01, 0)), rank(min(q + 0.01, 1)), rank(q)
            assert lo <= got <= hi or abs(got - exact_q) <= 0.05 * abs(exact_q)


def _series(spark, stocks_by_product):
    t0 = datetime(2025, 9, 1)
    rows = []
    for pid, stocks in stocks_by_product.items():
        for i, s in enumerate(stocks):
            rows.append((pid, f"p{pid}", "cat", "b", 1.0, s, t0 + timedelta(days=i), f"f{i:03d}.json", 0))
    return spark.createDataFrame(rows, RAW)


def test_stockout_forecast_orders_risk(spark):
    raw = _series(spark, {1: [2, 1, 0, 3, 1, 2, 0, 1], 2: [300, 250, 180, 220, 400, 260, 300, 310], 3: [50]})
    got = {r.product_id: r for r in forecast.stockout_forecast(raw).collect()}
    assert set(got) == {1, 2, 3}
    assert all(0.0 <= r.p_low_next <= 1.0 for r in got.values())
    assert got[1].p_low_next > got[3].p_low_next > got[2].p_low_next
    assert got[3].observed_transitions == 0 and got[1].versions == 8


def test_anomaly_flags_the_spike(spark):
    steady = [100, 101, 99, 100, 102, 101, 100, 99, 101, 100]
    spiky = steady[:5] + [5000] + steady[5:]
    raw = _series(spark, {1: spiky, 2: steady})
    got = forecast.stock_anomaly_scores(raw).where("is_anomaly").collect()
    assert {(r.product_id, r.stock) for r in got} >= {(1, 5000)}
    assert all(r.product_id == 1 for r in got)


def test_alert_messages_bodies_parse(spark):
    d = f"{data_root()}/sf0.001"
    msgs = queries.alert_messages(spark, d).collect()
    detail = queries.low_stock_detail(spark, d).collect()
    assert len(msgs) == len(detail)
    want = sorted((r.product_id, r.product_name, r.stock, r.alert_level, r.reorder_qty) for r in detail)
    got = []
    for m in msgs:
        body = json.loads(m.body)
        assert set(body) == {"product_name", "current_stock", "alert_level", "reorder_qty"}
        assert m.subject.startswith(m.tag) and body["product_name"] in m.subject
        assert m.tag == "[" + body["alert_level"].upper() + "]"
        got.append((m.product_id, body["product_name"], body["current_stock"], body["alert_level"], body["reorder_qty"]))
    assert sorted(got) == want


def test_stockout_forecast_held_out(spark):
    """Trained without each product's last version, the forecast scores that version no worse than a constant rate."""
    from pyspark.sql import Window

    from shelfwise.functions.rules import stock_state
    from shelfwise.operators.clean import clean_versions

    raw = read_table(spark, f"{data_root()}/sf0.01", "raw_products").where("product_id IS NOT NULL")
    v = clean_versions(raw)
    last = v.withColumn("_r", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.col("ingestion_time").desc(), F.col("source_file").desc())
    )).where("_r = 1").select("product_id", "source_file",
                              stock_state("stock").isin("Critical", "High", "Medium").cast("double").alias("y"))
    train = raw.join(last.select("product_id", "source_file"), ["product_id", "source_file"], "left_anti")
    pred = forecast.stockout_forecast(train).join(last, "product_id")
    rate = pred.agg(F.avg("y")).first()[0]
    scores = pred.agg(
        F.avg((F.col("p_low_next") - F.col("y")) ** 2).alias("model"),
        F.avg((F.lit(rate) - F.col("y")) ** 2).alias("constant"),
    ).first()
    assert scores.model <= scores.constant + 0.005, scores


def test_days_of_cover(spark):
    # Product 1 loses 10 units a day; product 2 only gains; product 3 is empty.
    raw = _series(spark, {1: [100, 90, 80], 2: [5, 50, 60], 3: [7, 0]})
    got = {r.product_id: r for r in forecast.days_of_cover(raw).collect()}
    assert got[1].daily_depletion == 10.0 and got[1].days_of_cover == 8.0
    assert got[2].units_depleted == 0 and got[2].days_of_cover is None
    assert got[3].days_of_cover == 0.0
