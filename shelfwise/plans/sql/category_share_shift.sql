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
  FROM days d JOIN rows r ON r.rday <= d.day GROUP BY d.day, r.product_id),
daily AS (
SELECT day, category, count(*) AS products, CAST(sum(stock) AS BIGINT) AS total_stock,
       count(*) FILTER (WHERE stock < 10) AS low_products
FROM state GROUP BY day, category),
ends AS (
  SELECT d.*, t.dp, t.ds, d.day = (SELECT min(day) FROM daily) AS is_first, d.day = (SELECT max(day) FROM daily) AS is_last
  FROM daily d JOIN (SELECT day, sum(products) AS dp, sum(total_stock) AS ds FROM daily GROUP BY day) t USING (day)
  WHERE d.day = (SELECT min(day) FROM daily) OR d.day = (SELECT max(day) FROM daily)),
shares AS (
  SELECT category,
         max(CASE WHEN is_first THEN products END) AS products_first,
         max(CASE WHEN is_last THEN products END) AS products_last,
         max(CASE WHEN is_first THEN products / dp END) AS product_share_first,
         max(CASE WHEN is_last THEN products / dp END) AS product_share_last,
         max(CASE WHEN is_first AND ds <> 0 THEN total_stock / ds END) AS stock_share_first,
         max(CASE WHEN is_last AND ds <> 0 THEN total_stock / ds END) AS stock_share_last
  FROM ends GROUP BY category)
SELECT category, COALESCE(products_first, 0) AS products_first, COALESCE(products_last, 0) AS products_last,
       COALESCE(product_share_first, 0.0) AS product_share_first, COALESCE(product_share_last, 0.0) AS product_share_last,
       stock_share_first, stock_share_last,
       COALESCE(product_share_last, 0.0) - COALESCE(product_share_first, 0.0) AS product_share_change
FROM shares
