"""Upsert laws: batch split and order do not matter, replays change nothing, keys stay unique."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.merge import rebuild_inventory, upsert_latest
from shelfwise.streaming.upsert import batch_latest
from tests.helpers import SNAPSHOT_SCHEMA

RAW_SCHEMA = "product_id bigint, stock bigint, price double, ingestion_time timestamp, source_file string, source_pos bigint"
T0 = datetime(2025, 9, 1)

ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3, 4])),  # product 1 is hot; None is a missing key
    st.one_of(st.none(), st.integers(-3, 250)),
    st.integers(0, 3),  # load index
    st.sampled_from(["a.json", "b.json", "c.json"]),
    st.integers(0, 4),
)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(p, s, 1.0, T0 + timedelta(days=t), f, pos) for p, s, t, f, pos in rows], RAW_SCHEMA
    )


def _as_set(df):
    return sorted(tuple(r) for r in df.select("product_id", "stock", "ingestion_time", "source_file", "source_pos").collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(1, 3), st.randoms())
def test_any_split_and_order_equals_one_load(spark, rows, parts, rnd):
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    whole = rebuild_inventory(_frame(spark, rows))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    inv = empty
    for i in range(parts):
        batch = _frame(spark, shuffled[i::parts])
        inv = upsert_latest(inv, batch_latest(batch)).drop("action")
        inv = spark.createDataFrame(inv.collect(), SNAPSHOT_SCHEMA)
    assert _as_set(inv) == _as_set(whole)
    ids = [r.product_id for r in inv.collect()]
    assert len(ids) == len(set(ids))
    replayed = upsert_latest(inv, batch_latest(_frame(spark, rows))).drop("action")
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, inv.collect()))
