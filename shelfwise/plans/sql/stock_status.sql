SELECT product_id, stock,
       CASE WHEN stock < 10 THEN 'Low' WHEN stock > 100 THEN 'Over' ELSE 'Normal' END AS status,
       stock_status AS stored_status,
       (CASE WHEN stock < 10 THEN 'Low' WHEN stock > 100 THEN 'Over' ELSE 'Normal' END) = stock_status AS agrees
FROM stock_snapshot
