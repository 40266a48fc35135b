WITH products AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS product_name, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
low AS (
  SELECT product_id, stock, price, stock_status,
         CASE WHEN stock = 0 THEN 'Critical' WHEN stock <= 3 THEN 'High' ELSE 'Medium' END AS alert_level,
         CAST(CASE WHEN stock = 0 THEN 100 WHEN stock <= 3 THEN 75 ELSE 50 END AS INTEGER) AS reorder_qty
  FROM stock_snapshot WHERE stock < 10),
detail AS (
  SELECT l.product_id, p.product_name, COALESCE(p.category, 'Unknown') AS category, COALESCE(p.brand, 'Unknown') AS brand,
         l.stock, l.price, l.stock_status, l.alert_level, l.reorder_qty
  FROM low l JOIN products p USING (product_id))
SELECT * FROM detail ORDER BY stock, product_id
