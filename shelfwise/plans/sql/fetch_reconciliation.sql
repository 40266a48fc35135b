WITH pages AS (
  SELECT fetch_id, page_no FROM page_requests
  UNION
  SELECT fetch_id, unnest(range(0, max(total_pages))) FROM page_requests GROUP BY fetch_id),
landed AS (SELECT file_path FROM feed_files UNION SELECT source_file FROM raw_products)
SELECT p.fetch_id, p.page_no,
  CASE WHEN bool_or(l.file_path IS NOT NULL) THEN 'landed' WHEN bool_or(r.http_status = 200) THEN 'lost'
       WHEN count(r.request_id) > 0 THEN 'failed' ELSE 'missing' END AS state,
  count(r.request_id) AS attempts,
  list(r.http_status ORDER BY r.requested_at DESC, r.request_id DESC)[1] AS last_status
FROM pages p LEFT JOIN page_requests r ON r.fetch_id = p.fetch_id AND r.page_no = p.page_no
LEFT JOIN landed l ON l.file_path = r.file_path
GROUP BY p.fetch_id, p.page_no
