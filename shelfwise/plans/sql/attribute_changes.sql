WITH rows AS (
  SELECT product_id, COALESCE(title, 'Unknown') AS title, COALESCE(category, 'Uncategorized') AS category,
         COALESCE(brand, 'Unknown') AS brand, ingestion_time, source_file, source_pos
  FROM raw_products WHERE product_id IS NOT NULL),
long AS (
  SELECT product_id, 'title' AS attribute, title AS value, ingestion_time, source_file, source_pos FROM rows
  UNION ALL SELECT product_id, 'category', category, ingestion_time, source_file, source_pos FROM rows
  UNION ALL SELECT product_id, 'brand', brand, ingestion_time, source_file, source_pos FROM rows),
latest AS (
  SELECT product_id, attribute, value FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, attribute
             ORDER BY ingestion_time DESC, source_file DESC, source_pos DESC NULLS LAST) AS rn FROM long) WHERE rn = 1),
counts AS (SELECT product_id, attribute, count(DISTINCT value) AS distinct_values FROM long GROUP BY product_id, attribute)
SELECT c.product_id, c.attribute, c.distinct_values, l.value AS latest_value
FROM counts c JOIN latest l USING (product_id, attribute) WHERE c.distinct_values >= 2
