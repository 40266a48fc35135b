SELECT product_id, source_file, source_pos, ingestion_time FROM raw_products WHERE product_id IS NOT NULL
