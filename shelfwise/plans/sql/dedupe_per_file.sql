WITH dedup AS (
  SELECT product_id, source_file, source_pos, stock, price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file
          ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM dedup
