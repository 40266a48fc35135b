"""Small builders for handmade test frames."""

from __future__ import annotations

from datetime import datetime

SNAPSHOT_SCHEMA = (
    "product_id bigint, stock bigint, price double, ingestion_time timestamp, "
    "source_file string, source_pos bigint, stock_status string"
)
PENDING_SCHEMA = (
    "product_id bigint, source_file string, source_pos bigint, stock bigint, price double, ingestion_time timestamp"
)

T1, T2, T3 = datetime(2025, 9, 1), datetime(2025, 9, 2), datetime(2025, 9, 3)


def status(stock: int) -> str:
    return "Low" if stock < 10 else "Over" if stock > 100 else "Normal"


def snapshot(spark, rows):
    """rows: (product_id, stock, time[, file, pos])."""
    full = []
    for r in rows:
        pid, stock, t, f, pos = (*r, "a.json", 0)[:5] if len(r) == 3 else (*r, 0)[:5] if len(r) == 4 else r
        full.append((pid, stock, 1.0, t, f, pos, status(stock)))
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def pending(spark, rows):
    """rows: (product_id, stock, time, file[, pos])."""
    full = [(r[0], r[3], r[4] if len(r) > 4 else 0, r[1], 1.0, r[2]) for r in rows]
    return spark.createDataFrame(full, PENDING_SCHEMA)
