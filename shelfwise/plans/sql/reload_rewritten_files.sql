WITH files AS (
  SELECT f.file_path, any_value(f.modified_at) AS modified_at, any_value(f.body) AS body
  FROM feed_files f JOIN (SELECT source_file, max(ingestion_time) AS loaded FROM raw_products GROUP BY source_file) r ON f.file_path = r.source_file
  WHERE f.modified_at > r.loaded GROUP BY f.file_path),
el AS (
  SELECT file_path, modified_at, unnest(range(0, CAST(json_array_length(body, '$.products') AS BIGINT))) AS source_pos,
         unnest(json_extract(body, '$.products[*]')) AS e
  FROM files WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'),
versions AS (
  SELECT product_id, stock, price, ingestion_time, source_file, source_pos FROM raw_products
  UNION ALL
  SELECT TRY_CAST(trunc(TRY_CAST(e ->> '$.id' AS DECIMAL(38,10))) AS BIGINT), TRY_CAST(trunc(TRY_CAST(e ->> '$.stock' AS DECIMAL(38,10))) AS BIGINT),
         TRY_CAST(e ->> '$.price' AS DOUBLE), modified_at, file_path, source_pos
  FROM el)
SELECT product_id, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time, source_file, source_pos,
  CASE WHEN COALESCE(stock, 0) < 10 THEN 'Low' WHEN COALESCE(stock, 0) > 100 THEN 'Over' ELSE 'Normal' END AS stock_status
FROM versions WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) = 1
