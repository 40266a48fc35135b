"""Groups of rows that share a key, made fit for exhaustive comparison without an unbounded group.

Input rows have a `node` (the shared key), an `item` and its payload columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that are compared with each other at once in one task.
BLOCK = 512


def with_sizes(rows: DataFrame, key: str = "node") -> DataFrame:
    """Rows whose key occurs at least twice, with `size`. Counts are summed before the shuffle, and the join splits a hot key."""
    return rows.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias("size")).where("size > 1"), key)


def once(members: DataFrame) -> DataFrame:
    """Drops a node whose items are exactly those of another node."""
    kept = (
        members.groupBy("node", "size")
        .agg(F.sum(F.xxhash64("item") % 2**40).alias("a"), F.sum(F.xxhash64("item", F.lit(1)) % 2**40).alias("b"))
        .groupBy("size", "a", "b")
        .agg(F.min("node").alias("node"))
        .select("node")
    )
    return members.join(kept, "node", "left_semi")


def blocks(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Adds `task`: nodes of up to `block` items are one task; a larger one is cut into parts, with a task for every pair of parts.

    Every pair of items of a node still meets in some task, and no task has
    more than about two parts.
    """
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("item", F.lit(2)), parts).cast("int")
    other = F.explode(F.when(parts == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), parts - 1)))
    return (
        members.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("task", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other")
    )


def pairs(end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each place with every later one before its `end`, in arrays no longer than `end`: first all next places, then those after them."""
    behind = end - np.arange(len(end)) - 1
    low, step = np.flatnonzero(behind > 0), 1
    while len(low):
        yield low, low + step
        step += 1
        low = low[behind[low] >= step]
