WITH g AS (
  SELECT source_file, ingestion_time, count(*) AS n
  FROM raw_products
  GROUP BY product_id, title, category, brand, price, stock, discountPercentage, rating, weight,
           minimumOrderQuantity, sku, tags, dimensions, ingestion_time, source_file, source_pos)
SELECT source_file, ingestion_time, count(*) FILTER (WHERE n > 1) AS duplicated_rows, CAST(sum(n - 1) AS BIGINT) AS extra_copies
FROM g GROUP BY source_file, ingestion_time HAVING count(*) FILTER (WHERE n > 1) > 0
