WITH versions AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
x AS (SELECT *, lag(stock) OVER (PARTITION BY product_id ORDER BY ingestion_time, source_file) AS prev_stock FROM versions)
SELECT product_id, source_file, ingestion_time AS changed_at, prev_stock, stock, stock - prev_stock AS delta
FROM x WHERE prev_stock IS NOT NULL AND prev_stock <> stock
