WITH counts AS (SELECT DISTINCT product_id, category, day, stock FROM shelf_stock),
sales AS (
  SELECT *, greatest(COALESCE(lag(stock) OVER (PARTITION BY product_id ORDER BY day) - stock, 0), 0) AS sold FROM counts),
stretches AS (
  SELECT a.product_id, a.day, sum(b.sold) AS units FROM sales a
  JOIN sales b ON a.product_id = b.product_id AND b.day BETWEEN a.day AND a.day + 6 GROUP BY a.product_id, a.day),
points AS (SELECT product_id, CAST(max(units) AS BIGINT) AS reorder_point FROM stretches GROUP BY product_id)
SELECT product_id, arg_max(category, day) AS category, any_value(reorder_point) AS reorder_point,
  count(*) FILTER (WHERE stock <= 0) AS empty_days, any_value(reorder_point) > 9 AS fixed_rule_late
FROM counts JOIN points USING (product_id) GROUP BY product_id
