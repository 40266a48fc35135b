WITH products AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS product_name, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
inv AS (SELECT product_id, count(*) AS n FROM stock_snapshot GROUP BY product_id)
SELECT p.product_id, 'no_inventory' AS side, CAST(0 AS BIGINT) AS inventory_rows FROM products p ANTI JOIN inv USING (product_id)
UNION ALL
SELECT i.product_id, 'no_product', CAST(i.n AS BIGINT) FROM inv i ANTI JOIN products USING (product_id)
