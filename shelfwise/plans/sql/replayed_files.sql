SELECT source_file, count(*) AS merges, count(DISTINCT run_id) AS runs, min(merged_at) AS first_merged_at, max(merged_at) AS last_merged_at
FROM merged_files GROUP BY source_file HAVING count(*) >= 2
