WITH versions AS (
  SELECT product_id, stock, ingestion_time, source_file, source_pos, 0 AS new FROM stock_snapshot
  UNION ALL
  SELECT product_id, COALESCE(stock, 0), ingestion_time, source_file, source_pos, 1 FROM raw_products
  WHERE product_id IS NOT NULL AND source_file NOT IN (SELECT source_file FROM merged_files)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST, new DESC) AS last,
    row_number() OVER (PARTITION BY product_id, new ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS last_of_side
  FROM versions),
stocks AS (
  SELECT product_id, max(CASE WHEN new = 0 AND last_of_side = 1 THEN stock END) AS old, max(CASE WHEN last = 1 THEN stock END) AS stock
  FROM ranked GROUP BY product_id),
levels AS (
  SELECT product_id, stock,
    CASE WHEN old = 0 THEN 3 WHEN old <= 3 THEN 2 WHEN old < 10 THEN 1 ELSE 0 END AS was,
    CASE WHEN stock = 0 THEN 3 WHEN stock <= 3 THEN 2 WHEN stock < 10 THEN 1 ELSE 0 END AS is_now
  FROM stocks)
SELECT product_id, ['None', 'Medium', 'High', 'Critical'][was + 1] AS previous_level, ['None', 'Medium', 'High', 'Critical'][is_now + 1] AS alert_level,
  stock, [0, 50, 75, 100][is_now + 1] AS reorder_qty, CASE WHEN is_now > was THEN 'worse' ELSE 'better' END AS change
FROM levels WHERE was <> is_now
