SELECT 'Low stock detected' AS message, low AS low_stock_count, CAST(10 AS INTEGER) AS reorder_threshold,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS alert_time
FROM (SELECT CAST(count(*) FILTER (WHERE stock < 10) AS BIGINT) AS low FROM stock_snapshot)
WHERE low > 0
