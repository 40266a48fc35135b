WITH pending AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products r WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM merged_files m WHERE m.source_file = r.source_file)) WHERE rn = 1),
cur AS (SELECT product_id, ingestion_time AS snapshot_time FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
  FROM stock_snapshot) WHERE rn = 1)
SELECT p.product_id, p.source_file, p.ingestion_time, c.snapshot_time,
  CASE WHEN p.ingestion_time < c.snapshot_time THEN 'older' ELSE 'same_time' END AS relation
FROM pending p JOIN cur c USING (product_id) WHERE p.ingestion_time <= c.snapshot_time
