WITH merged AS (SELECT * FROM raw_products r WHERE product_id IS NOT NULL
                  AND EXISTS (SELECT 1 FROM merged_files m WHERE m.source_file = r.source_file)),
rb AS (SELECT product_id, ingestion_time, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price
       FROM (SELECT *, row_number() OVER (PARTITION BY product_id
               ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn FROM merged) WHERE rn = 1),
sn AS (SELECT product_id, ingestion_time, source_file, source_pos, stock, price
       FROM (SELECT *, row_number() OVER (PARTITION BY product_id
               ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn FROM stock_snapshot) WHERE rn = 1),
j AS (
  SELECT COALESCE(s.product_id, r.product_id) AS product_id,
         CASE WHEN s.product_id IS NULL THEN 'missing_in_snapshot'
              WHEN r.product_id IS NULL THEN 'missing_in_raw'
              WHEN (s.ingestion_time, s.source_file, COALESCE(s.source_pos, r.source_pos, -1)) < (r.ingestion_time, r.source_file, COALESCE(r.source_pos, -1)) THEN 'stale'
              WHEN (s.ingestion_time, s.source_file, COALESCE(s.source_pos, r.source_pos, -1)) > (r.ingestion_time, r.source_file, COALESCE(r.source_pos, -1)) THEN 'ahead_of_ledger'
              WHEN s.stock IS DISTINCT FROM r.stock OR s.price IS DISTINCT FROM r.price THEN 'value_mismatch' END AS issue,
         s.ingestion_time AS snapshot_time, r.ingestion_time AS rebuilt_time, s.stock AS snapshot_stock, r.stock AS rebuilt_stock
  FROM sn s FULL OUTER JOIN rb r ON s.product_id = r.product_id)
SELECT * FROM j WHERE issue IS NOT NULL
