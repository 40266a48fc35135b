SELECT product_id, COALESCE(title, 'Unknown') AS title, COALESCE(category, 'Uncategorized') AS category,
       COALESCE(brand, 'Unknown') AS brand, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price,
       source_file, source_pos
FROM raw_products WHERE product_id IS NOT NULL
