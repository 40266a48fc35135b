WITH t AS (
  SELECT run_id, regexp_replace(pipeline_name, '^\s+|\s+$', '', 'g') AS pipeline_name,
         regexp_replace(status, '^''(.*)''$', '\1', 's') AS status,
         TRY_CAST(rows_read AS BIGINT) AS rows_read, TRY_CAST(rows_written AS BIGINT) AS rows_written,
         CAST(substr(start_time, 1, 26) || '+00' AS TIMESTAMPTZ) AS start_time,
         CAST(substr(end_time, 1, 26) || '+00' AS TIMESTAMPTZ) AS end_time, error_message
  FROM run_audit)
SELECT run_id, pipeline_name, status, rows_read, rows_written, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, error_message
FROM t
