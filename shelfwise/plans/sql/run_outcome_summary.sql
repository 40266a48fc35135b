WITH t AS (
  SELECT run_id, regexp_replace(pipeline_name, '^\s+|\s+$', '', 'g') AS pipeline_name,
         regexp_replace(status, '^''(.*)''$', '\1', 's') AS status,
         TRY_CAST(rows_read AS BIGINT) AS rows_read, TRY_CAST(rows_written AS BIGINT) AS rows_written,
         CAST(substr(start_time, 1, 26) || '+00' AS TIMESTAMPTZ) AS start_time,
         CAST(substr(end_time, 1, 26) || '+00' AS TIMESTAMPTZ) AS end_time, error_message
  FROM run_audit),
c AS (SELECT run_id, pipeline_name, status, rows_read, rows_written, start_time, end_time FROM t)
SELECT pipeline_name, CAST(timezone('UTC', start_time) AS DATE) AS run_date, count(*) AS runs,
  count(*) FILTER (WHERE status = 'Succeeded') AS succeeded, count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE end_time = start_time) AS zero_duration, count(*) FILTER (WHERE end_time < start_time) AS negative_duration,
  CAST(COALESCE(sum(rows_written), 0) AS BIGINT) AS rows_written
FROM c GROUP BY 1, 2
