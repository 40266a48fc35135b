WITH dedup AS (
  SELECT product_id, source_file, source_pos, stock, price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file
          ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT product_id, source_file, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time, source_pos,
  CASE WHEN COALESCE(stock, 0) < 10 THEN 'Low' WHEN COALESCE(stock, 0) > 100 THEN 'Over' ELSE 'Normal' END AS stock_status
FROM dedup
