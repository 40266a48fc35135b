WITH products AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS product_name, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT 'raw' AS table_name, (SELECT count(*) FROM raw_products) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'inventory', (SELECT count(*) FROM stock_snapshot)
UNION ALL SELECT 'low_stock', (SELECT count(*) FROM stock_snapshot WHERE stock < 10)
UNION ALL SELECT 'over_stock', (SELECT count(*) FROM stock_snapshot WHERE stock > 100)
