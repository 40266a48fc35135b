"""Timestamp literals that mean the same instant whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc_text(value: str | datetime) -> str:
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return str(value).replace("T", " ").removesuffix("Z").removesuffix("+00:00")


def timestamp_literal(value: str | datetime | Column) -> Column:
    """A timestamp literal read as UTC; naive values are taken as UTC. Columns pass through."""
    if isinstance(value, Column):
        return value
    return F.expr(f"timestamp'{_utc_text(value)}+00:00'")


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))
