WITH versions AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT product_id, ingestion_time, source_file,
  CASE WHEN stock = 0 THEN 'Critical' WHEN stock <= 3 THEN 'High' WHEN stock < 10 THEN 'Medium' WHEN stock <= 100 THEN 'Normal' ELSE 'Over' END AS st
  FROM versions),
p AS (SELECT product_id, lag(st) OVER (PARTITION BY product_id ORDER BY ingestion_time, source_file) AS from_state, st AS to_state FROM s)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT product_id) AS products
FROM p WHERE from_state IS NOT NULL GROUP BY from_state, to_state
