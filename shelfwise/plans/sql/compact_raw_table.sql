WITH once AS (SELECT DISTINCT * FROM raw_products),
old AS (SELECT CAST(ingestion_time AS DATE) AS load_day, count(*) AS n FROM raw_products GROUP BY 1)
SELECT old.load_day, count(*) AS rows, count(DISTINCT source_file) AS source_files, count(DISTINCT product_id) AS products,
  CAST(COALESCE(sum(stock), 0) AS BIGINT) AS units, any_value(n) - count(*) AS removed_rows
FROM once JOIN old ON CAST(once.ingestion_time AS DATE) = old.load_day GROUP BY old.load_day
