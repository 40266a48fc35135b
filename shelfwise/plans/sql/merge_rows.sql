WITH pending AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products r WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM merged_files m WHERE m.source_file = r.source_file)) WHERE rn = 1),
src AS (
  SELECT product_id, stock, price, ingestion_time, source_file,
         CASE WHEN stock < 10 THEN 'Low' WHEN stock > 100 THEN 'Over' ELSE 'Normal' END AS stock_status
  FROM pending),
tgt AS (
  SELECT product_id, stock, price, ingestion_time, source_file, stock_status, count(*) AS copies
  FROM stock_snapshot GROUP BY ALL),
matched AS (
  SELECT t.product_id, t.stock, t.price, t.ingestion_time, t.source_file, t.stock_status, t.copies,
         count(s.product_id) AS matches,
         any_value(s.stock) AS s_stock, any_value(s.price) AS s_price, any_value(s.ingestion_time) AS s_time,
         any_value(s.source_file) AS s_file, any_value(s.stock_status) AS s_status
  FROM tgt t LEFT JOIN src s ON s.product_id = t.product_id AND t.ingestion_time < s.ingestion_time
  GROUP BY ALL),
failed AS (SELECT COALESCE(max(matches), 0) >= 2 AS f FROM matched),
kept AS (
  SELECT CASE WHEN matches = 1 THEN product_id ELSE product_id END AS product_id,
         CASE WHEN matches = 1 THEN s_stock ELSE stock END AS stock,
         CASE WHEN matches = 1 THEN s_price ELSE price END AS price,
         CASE WHEN matches = 1 THEN s_time ELSE ingestion_time END AS ingestion_time,
         CASE WHEN matches = 1 THEN s_file ELSE source_file END AS source_file,
         CASE WHEN matches = 1 THEN s_status ELSE stock_status END AS stock_status
  FROM matched, range(copies) AS r(i)),
inserted AS (
  SELECT s.* FROM src s
  WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.product_id = s.product_id AND t.ingestion_time < s.ingestion_time))
SELECT *, CAST(NULL AS VARCHAR) AS error FROM (SELECT * FROM kept UNION ALL SELECT * FROM inserted)
WHERE NOT (SELECT f FROM failed)
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS TIMESTAMPTZ),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'MULTIPLE_MATCH'
WHERE (SELECT f FROM failed)
