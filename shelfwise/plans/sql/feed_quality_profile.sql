SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE stock IS NULL) AS null_stock,
  count(*) FILTER (WHERE stock < 0) AS negative_stock,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE price = 0.0) AS zero_price,
  count(*) FILTER (WHERE title IS NULL) AS null_title,
  count(*) FILTER (WHERE category IS NULL) AS null_category,
  count(*) FILTER (WHERE brand = '') AS empty_brand,
  count(*) - count(DISTINCT product_id) AS repeated_products
FROM raw_products GROUP BY source_file
