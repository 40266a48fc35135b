WITH pending AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products r WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM merged_files m WHERE m.source_file = r.source_file)) WHERE rn = 1)
SELECT * FROM pending
