WITH r AS (SELECT source_file, count(*) AS raw_rows FROM raw_products GROUP BY source_file),
m AS (SELECT source_file, count(*) AS merges, max(merged_at) AS last_merged_at FROM merged_files GROUP BY source_file)
SELECT COALESCE(r.source_file, m.source_file) AS source_file,
       CASE WHEN r.source_file IS NOT NULL AND m.source_file IS NOT NULL THEN 'merged'
            WHEN r.source_file IS NOT NULL THEN 'pending' ELSE 'orphan' END AS state,
       CAST(COALESCE(r.raw_rows, 0) AS BIGINT) AS raw_rows, CAST(COALESCE(m.merges, 0) AS BIGINT) AS merges, m.last_merged_at
FROM r FULL OUTER JOIN m ON r.source_file = m.source_file
