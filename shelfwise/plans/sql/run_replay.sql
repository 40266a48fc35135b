WITH pr AS (SELECT DISTINCT product_id, ingestion_time FROM raw_products WHERE product_id IS NOT NULL),
f AS (SELECT product_id, min(ingestion_time) AS first_t FROM pr GROUP BY product_id),
per AS (SELECT pr.ingestion_time, count(*) FILTER (WHERE pr.ingestion_time = f.first_t) AS inserted,
               count(*) FILTER (WHERE pr.ingestion_time > f.first_t) AS updated
        FROM pr JOIN f USING (product_id) GROUP BY pr.ingestion_time),
runs AS (SELECT DISTINCT ingestion_time FROM raw_products)
SELECT r.ingestion_time, COALESCE(p.inserted, 0) AS inserted, COALESCE(p.updated, 0) AS updated,
       CAST(sum(COALESCE(p.inserted, 0)) OVER (ORDER BY r.ingestion_time ROWS UNBOUNDED PRECEDING) AS BIGINT) AS inventory_size
FROM runs r LEFT JOIN per p USING (ingestion_time)
