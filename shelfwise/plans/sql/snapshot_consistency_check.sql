WITH t AS (
  SELECT product_id, count(*) AS rows,
         count(DISTINCT (ingestion_time, source_file, source_pos)) AS versions,
         count(*) - count(DISTINCT (product_id, stock, price, ingestion_time, source_file, source_pos, stock_status)) AS exact_duplicates,
         count(*) FILTER (WHERE stock_status <> CASE WHEN stock < 10 THEN 'Low' WHEN stock > 100 THEN 'Over' ELSE 'Normal' END) AS bad_status
  FROM stock_snapshot GROUP BY product_id)
SELECT * FROM t WHERE rows > 1 OR bad_status > 0
