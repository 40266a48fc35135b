"""Bucketed previous/next rows equal a brute-force ordering, hot keys included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.neighbors import running_count, with_neighbors

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 40), st.integers(-5, 5), st.booleans()),
    min_size=1, max_size=40,
)


def _brute(rows):
    by_key = {}
    for k, t, v, f in sorted(set(rows)):
        by_key.setdefault(k, []).append((t, v, f))
    out = {}
    for k, seq in by_key.items():
        n = 0
        for i, (t, v, f) in enumerate(seq):
            n += int(f)
            prev = seq[i - 1][1] if i else None
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            out[(k, t)] = (prev, nxt, i > 0, i + 1 < len(seq), n)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_matches_brute_force(spark, rows):
    # One row per (key, t); t is the order and t // 7 the bucket, so keys span several buckets.
    uniq = {(k, t): (k, t, v, f) for k, t, v, f in rows}
    df = spark.createDataFrame(list(uniq.values()), "k int, t int, v int, f boolean")
    got = with_neighbors(df, "k", ["t"], ["v"], bucket=(F.col("t") / 7).cast("int"))
    got = running_count(got, "k", ["t"], "f", "n", bucket=(F.col("t") / 7).cast("int"))
    result = {(r.k, r.t): (r.prev_v, r.next_v, r.has_prev, r.has_next, r.n) for r in got.collect()}
    assert result == _brute(list(uniq.values()))
