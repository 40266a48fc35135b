SELECT product_id, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time, source_file,
  CASE WHEN COALESCE(stock, 0) < 10 THEN 'Low' WHEN COALESCE(stock, 0) > 100 THEN 'Over' ELSE 'Normal' END AS stock_status
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
      FROM raw_products WHERE product_id IS NOT NULL AND ingestion_time <= TIMESTAMPTZ '2025-11-01 00:00:00+00') WHERE rn = 1
