WITH files AS (
  SELECT file_path, any_value(body) AS body FROM feed_files GROUP BY file_path),
usable AS (
  SELECT file_path, body FROM files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'),
el AS (
  SELECT file_path AS source_file,
         unnest(range(0, CAST(json_array_length(body, '$.products') AS BIGINT))) AS source_pos,
         unnest(json_extract(body, '$.products[*]')) AS e
  FROM usable)
SELECT source_file, CAST(source_pos AS BIGINT) AS source_pos, e ->> '$.id' AS id_text, TRY_CAST(trunc(TRY_CAST(e ->> '$.id' AS DECIMAL(38,10))) AS BIGINT) AS product_id
FROM el WHERE regexp_full_match(e ->> '$.id', '[0-9]+') AND TRY_CAST(e ->> '$.id' AS DECIMAL(38,0)) > 9007199254740992
