WITH versions AS (
  SELECT product_id, source_file, price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_time DESC, source_file DESC) AS rk,
                  count(*) OVER (PARTITION BY product_id) AS n FROM versions),
pairs AS (
  SELECT product_id, max(CASE WHEN rk = 2 THEN price END) AS old_price, max(CASE WHEN rk = 1 THEN price END) AS new_price,
         max(CASE WHEN rk = 1 THEN ingestion_time END) AS changed_at
  FROM ranked WHERE rk <= 2 AND n >= 2 GROUP BY product_id)
SELECT product_id, old_price, new_price,
       CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100 END AS pct_change, changed_at
FROM pairs WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
