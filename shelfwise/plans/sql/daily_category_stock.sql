WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(min(timezone('UTC', ingestion_time)) AS DATE),
                                  CAST(max(timezone('UTC', ingestion_time)) AS DATE), INTERVAL 1 DAY)) AS d
    FROM raw_products)),
rows AS (SELECT product_id, COALESCE(stock, 0) AS stock, COALESCE(category, 'Uncategorized') AS category,
                ingestion_time, source_file, source_pos, CAST(timezone('UTC', ingestion_time) AS DATE) AS rday
         FROM raw_products WHERE product_id IS NOT NULL),
state AS (
  SELECT d.day, r.product_id, arg_max(r.stock, (r.ingestion_time, r.source_file, COALESCE(r.source_pos, -1))) AS stock,
         arg_max(r.category, (r.ingestion_time, r.source_file, COALESCE(r.source_pos, -1))) AS category
  FROM days d JOIN rows r ON r.rday <= d.day GROUP BY d.day, r.product_id)
SELECT day, category, count(*) AS products, CAST(sum(stock) AS BIGINT) AS total_stock,
       count(*) FILTER (WHERE stock < 10) AS low_products
FROM state GROUP BY day, category
