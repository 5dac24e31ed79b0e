-- customer_sales_summary: reference result over the project tables, registered as views under their names.
WITH g AS (SELECT customer_id, count(*) AS sales, count(DISTINCT product_id) AS products,
  CAST(sum(line_total) AS DECIMAL(26,6)) AS line_total, max(line_total) AS max_line_total FROM stored_sales GROUP BY customer_id)
SELECT g.customer_id, c.id_number, (c.given_name || ' ' || c.first_surname || ' ' || c.second_surname) AS full_name, g.sales, g.products, g.line_total, g.max_line_total
FROM g LEFT JOIN stored_customers c ON c.customer_id = g.customer_id
