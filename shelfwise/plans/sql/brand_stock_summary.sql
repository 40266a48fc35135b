WITH products AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS product_name, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
joined AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, s.stock, s.price, s.stock_status
  FROM products p JOIN stock_snapshot s USING (product_id))
SELECT brand, count(DISTINCT product_id) AS products, count(*) AS rows, CAST(sum(stock) AS BIGINT) AS total_stock,
       avg(price) AS avg_price, count(*) FILTER (WHERE stock < 10) AS low_rows
FROM joined GROUP BY brand
