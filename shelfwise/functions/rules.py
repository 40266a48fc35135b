"""Stock status and alert rules as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.policy import DEFAULT_POLICY, StockPolicy


def stock_status(stock: Column | str = "stock", policy: StockPolicy = DEFAULT_POLICY) -> Column:
    """Low below the low threshold (negatives included), Over above the over threshold, else Normal."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (
        F.when(s < policy.low_below, F.lit("Low"))
        .when(s > policy.over_above, F.lit("Over"))
        .otherwise(F.lit("Normal"))
    )


def low_alert_level(stock: Column | str = "stock", policy: StockPolicy = DEFAULT_POLICY) -> Column:
    """Critical at exactly zero, High at or below the high bound (negatives too), else Medium."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (
        F.when(s == 0, F.lit("Critical"))
        .when(s <= policy.high_at_most, F.lit("High"))
        .otherwise(F.lit("Medium"))
    )


def low_reorder_qty(stock: Column | str = "stock", policy: StockPolicy = DEFAULT_POLICY) -> Column:
    """Suggested reorder units that go with :func:`low_alert_level`."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (
        F.when(s == 0, F.lit(policy.reorder_critical))
        .when(s <= policy.high_at_most, F.lit(policy.reorder_high))
        .otherwise(F.lit(policy.reorder_medium))
        .cast("int")
    )


def over_alert_level(stock: Column | str = "stock", policy: StockPolicy = DEFAULT_POLICY) -> Column:
    """Critical above the critical bound, High above the high bound, else Medium."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (
        F.when(s > policy.over_critical_above, F.lit("Critical"))
        .when(s > policy.over_high_above, F.lit("High"))
        .otherwise(F.lit("Medium"))
    )


def stock_state(stock: Column | str = "stock", policy: StockPolicy = DEFAULT_POLICY) -> Column:
    """Five-way state of a stock level: Critical, High, Medium (the low bands), Normal, Over."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (
        F.when(s == 0, F.lit("Critical"))
        .when(s <= policy.high_at_most, F.lit("High"))
        .when(s < policy.low_below, F.lit("Medium"))
        .when(s <= policy.over_above, F.lit("Normal"))
        .otherwise(F.lit("Over"))
    )
