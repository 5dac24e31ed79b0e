-- product_sales_summary: reference result over the project tables, registered as views under their names.
SELECT s.product_id, (SELECT min(product_name) FROM stored_products p WHERE p.product_id = s.product_id) AS product_name,
  count(*) AS sales, count(DISTINCT customer_id) AS buyers, CAST(sum(quantity) AS DECIMAL(20,2)) AS quantity,
  CAST(sum(line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales s GROUP BY s.product_id
