SELECT source_file, count(*) AS rows, min(ingestion_time) AS first_ingestion_time, count(DISTINCT ingestion_time) AS loads
FROM raw_products GROUP BY source_file
