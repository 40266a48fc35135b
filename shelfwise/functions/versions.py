"""Version order of raw rows and latest-row-per-key selection.

A row's version is (ingestion_time, source_file, source_pos): the load time,
then the file URI in binary order, then the position in the file's array,
null lowest. The greatest version of a key is its current row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ("ingestion_time", "source_file", "source_pos")


def version_struct(*extra: str, columns: Sequence[str] = VERSION_COLUMNS) -> Column:
    """A struct that sorts like the version order, optionally followed by tie-breakers."""
    return F.struct(*[F.col(c) for c in (*columns, *extra)])


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest.

    Planned as a partial aggregation on each input partition followed by a
    final one after the shuffle, so a key that holds a large share of the
    rows (a hot product) is reduced to one row per partition before it moves.
    Structs compare field by field with nulls lowest, which gives the version
    order. Rows equal in ``order`` and ``payload`` are interchangeable.
    """
    order = list(order)
    rest = [c for c in payload if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)])
