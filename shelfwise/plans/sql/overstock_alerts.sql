SELECT product_id, stock, price, ingestion_time, source_file, stock_status,
       CASE WHEN stock > 200 THEN 'Critical' WHEN stock > 150 THEN 'High' ELSE 'Medium' END AS alert_level,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS alert_time,
       CAST(0 AS INTEGER) AS reorder_qty
FROM stock_snapshot WHERE stock > 100
