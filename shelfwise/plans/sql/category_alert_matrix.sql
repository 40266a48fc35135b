WITH products AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS product_name, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
alerts AS (
  SELECT product_id, 'low' AS kind, CASE WHEN stock = 0 THEN 'Critical' WHEN stock <= 3 THEN 'High' ELSE 'Medium' END AS alert_level,
         CASE WHEN stock = 0 THEN 100 WHEN stock <= 3 THEN 75 ELSE 50 END AS reorder_qty FROM stock_snapshot WHERE stock < 10
  UNION ALL
  SELECT product_id, 'over', CASE WHEN stock > 200 THEN 'Critical' WHEN stock > 150 THEN 'High' ELSE 'Medium' END, 0
  FROM stock_snapshot WHERE stock > 100)
SELECT category, kind, alert_level, count(*) AS alert_rows, CAST(sum(reorder_qty) AS BIGINT) AS reorder_units
FROM alerts JOIN products USING (product_id) GROUP BY category, kind, alert_level
