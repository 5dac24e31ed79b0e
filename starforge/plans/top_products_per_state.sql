-- top_products_per_state: reference result over the project tables, registered as views under their names.
WITH t AS (SELECT c.state, s.product_id, CAST(sum(s.line_total) AS DECIMAL(26,6)) AS total
  FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id GROUP BY c.state, s.product_id HAVING sum(s.line_total) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total DESC, product_id) AS INTEGER) AS rank FROM t)
SELECT r.state, r.rank, r.product_id, (SELECT min(product_name) FROM stored_products p WHERE p.product_id = r.product_id) AS product_name, r.total
FROM r WHERE rank <= 3
