"""Previous and next rows of a key in an order, without one task per key.

A plain ``lag``/``lead`` window puts every row of a key into one task, so a
key that holds a large share of the rows (a product present in every feed
file) becomes one huge sort. Here the window runs per (key, bucket), where
the bucket is a coarse, order-compatible slice of the order (by default the
first order column itself, e.g. the load time, so a bucket holds one load
run), and the rows at the edges of each bucket are stitched to the
neighbouring buckets through a per-(key, bucket) summary whose window is as
long as the number of buckets a key has. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def with_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Adds ``prev_<c>`` / ``next_<c>`` for each of ``cols``, plus ``has_prev`` / ``has_next``.

    ``bucket`` must not decrease along ``order`` within a key (default: the
    first order column).
    The input columns are kept.
    """
    order = list(order)
    b = bucket if bucket is not None else F.col(order[0])
    base = df.withColumn("_bucket", b)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = base.withColumns(
        {
            "_has_p": F.lag(F.lit(1)).over(w_in).isNotNull(),
            "_has_n": F.lead(F.lit(1)).over(w_in).isNotNull(),
            **{f"_p_{c}": F.lag(c).over(w_in) for c in cols},
            **{f"_n_{c}": F.lead(c).over(w_in) for c in cols},
        }
    )
    edge = F.struct(*[F.col(c) for c in dict.fromkeys((*order, *cols))])
    summary = base.groupBy(key, "_bucket").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(
        key, "_bucket",
        F.lag("_last").over(wb).alias("_prev_last"),
        F.lead("_first").over(wb).alias("_next_first"),
    )
    j = inner.join(summary, [key, "_bucket"])
    out = j.withColumns(
        {
            "has_prev": F.col("_has_p") | F.col("_prev_last").isNotNull(),
            "has_next": F.col("_has_n") | F.col("_next_first").isNotNull(),
            **{f"prev_{c}": F.when(F.col("_has_p"), F.col(f"_p_{c}")).otherwise(F.col(f"_prev_last.{c}")) for c in cols},
            **{f"next_{c}": F.when(F.col("_has_n"), F.col(f"_n_{c}")).otherwise(F.col(f"_next_first.{c}")) for c in cols},
        }
    )
    helpers = ["_has_p", "_has_n", "_prev_last", "_next_first", *[f"_p_{c}" for c in cols], *[f"_n_{c}" for c in cols]]
    return out.drop(*helpers)


def running_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    flag: str,
    out: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Adds ``out`` = number of rows with ``flag`` true up to and including this row, per key.

    The running count is taken per (key, bucket) and offset by the counts of
    the key's earlier buckets, so no key is sorted in a single task.
    """
    order = list(order)
    b = bucket if bucket is not None else F.col(order[0])
    base = df.withColumn("_bucket", b).withColumn("_f", F.col(flag).cast("bigint"))
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = base.withColumn("_run", F.sum("_f").over(w_in))
    per_bucket = base.groupBy(key, "_bucket").agg(F.sum("_f").alias("_n"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    j = inner.join(offsets, [key, "_bucket"])
    return j.withColumn(out, F.col("_off") + F.col("_run")).drop("_bucket", "_f", "_run", "_off")
