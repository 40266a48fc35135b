SELECT CAST(count(*) FILTER (WHERE stock < 10) AS BIGINT) AS low_stock_count,
       CAST(count(*) FILTER (WHERE stock > 100) AS BIGINT) AS over_stock_count
FROM stock_snapshot
