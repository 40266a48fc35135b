"""Business thresholds, alert quantities and null defaults of the stock feed."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StockPolicy:
    """Thresholds and quantities used by the status, alert and cleaning rules.

    Stock below ``low_below`` is Low, above ``over_above`` is Over, anything in
    between Normal. Low-stock alerts are Critical at exactly zero, High at or
    below ``high_at_most`` (negatives included) and Medium otherwise;
    overstock alerts are Critical above ``over_critical_above``, High above
    ``over_high_above`` and Medium otherwise.
    """

    low_below: int = 10
    over_above: int = 100
    high_at_most: int = 3
    over_high_above: int = 150
    over_critical_above: int = 200
    # Suggested reorder units per low-stock level: Critical, High, Medium.
    reorder_critical: int = 100
    reorder_high: int = 75
    reorder_medium: int = 50
    # Values that replace nulls during cleaning.
    defaults: dict = field(
        default_factory=lambda: {
            "title": "Unknown",
            "brand": "Unknown",
            "category": "Uncategorized",
            "stock": 0,
            "price": 0.0,
        }
    )


DEFAULT_POLICY = StockPolicy()

# Default run time of a load when the caller gives none (UTC).
DEFAULT_RUN_TIME = "2026-01-01 00:00:00"
