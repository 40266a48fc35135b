WITH files AS (
  SELECT file_path, any_value(modified_at) AS modified_at, any_value(body) AS body FROM feed_files GROUP BY file_path),
usable AS (
  SELECT file_path, modified_at, body FROM files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'),
el AS (
  SELECT file_path, modified_at, unnest(json_extract(body, '$.products[*]')) AS e FROM usable),
k AS (
  SELECT file_path, modified_at, unnest(json_keys(e)) AS field
  FROM (SELECT * FROM el WHERE json_type(e) = 'OBJECT')),
per_file AS (
  SELECT file_path, field, count(*) AS elements_with_field, min(modified_at) AS modified_at FROM k GROUP BY file_path, field),
first AS (SELECT field, min(modified_at) AS first_seen FROM per_file GROUP BY field)
SELECT p.file_path, p.field, p.elements_with_field, f.first_seen, p.modified_at <= f.first_seen AS is_new
FROM per_file p JOIN first f USING (field)
