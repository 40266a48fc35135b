WITH versions AS (
  SELECT product_id, source_file, source_pos, COALESCE(stock, 0) AS stock, COALESCE(price, 0.0) AS price, ingestion_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, source_file ORDER BY source_pos DESC, ingestion_time DESC) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
x AS (SELECT product_id, ingestion_time, source_file, stock <= 0 AS out_,
  lag(stock <= 0) OVER w AS prev_out, lead(ingestion_time) OVER w AS next_time
  FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_time, source_file)),
y AS (SELECT *, sum(CASE WHEN out_ AND NOT COALESCE(prev_out, false) THEN 1 ELSE 0 END)
  OVER (PARTITION BY product_id ORDER BY ingestion_time, source_file ROWS UNBOUNDED PRECEDING) AS spell FROM x),
z AS (SELECT product_id, spell, min(ingestion_time) AS started_at, arg_max_null(next_time, (ingestion_time, source_file)) AS ended_at,
  count(*) AS versions FROM y WHERE out_ GROUP BY product_id, spell)
SELECT product_id, started_at, ended_at, versions,
  (epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 AS hours FROM z
