"""Column expressions shared by the operators: stock rules, version order, value parsing."""

from shelfwise.functions.neighbors import running_count, with_neighbors
from shelfwise.functions.rules import (
    low_alert_level,
    low_reorder_qty,
    over_alert_level,
    stock_state,
    stock_status,
)
from shelfwise.functions.timeutil import timestamp_literal, utc_date
from shelfwise.functions.versions import latest_by_key, version_struct

__all__ = [
    "latest_by_key",
    "low_alert_level",
    "low_reorder_qty",
    "over_alert_level",
    "running_count",
    "stock_state",
    "stock_status",
    "timestamp_literal",
    "utc_date",
    "version_struct",
    "with_neighbors",
]
