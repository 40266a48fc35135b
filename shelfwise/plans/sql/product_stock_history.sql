WITH versions AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT product_id, source_file, stock, price, ingestion_time AS valid_from,
  lead(ingestion_time) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_time, source_file)
