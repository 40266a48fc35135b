SELECT product_id, stock, price, ingestion_time, source_file, stock_status,
       CASE WHEN stock = 0 THEN 'Critical' WHEN stock <= 3 THEN 'High' ELSE 'Medium' END AS alert_level,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS alert_time,
       CAST(CASE WHEN stock = 0 THEN 100 WHEN stock <= 3 THEN 75 ELSE 50 END AS INTEGER) AS reorder_qty
FROM stock_snapshot WHERE stock < 10
