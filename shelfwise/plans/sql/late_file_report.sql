WITH f AS (SELECT source_file, min(ingestion_time) AS first_t, count(*) AS rows FROM raw_products GROUP BY source_file),
g AS (SELECT source_file, TRY_CAST(regexp_extract(source_file, '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1) AS DATE) AS path_date,
             CAST(timezone('UTC', first_t) AS DATE) AS loaded_date, rows FROM f)
SELECT source_file, path_date, loaded_date, CAST(loaded_date - path_date AS INTEGER) AS lag_days, rows
FROM g WHERE path_date < loaded_date
