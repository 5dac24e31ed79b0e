-- sales_by_state_city: reference result over the project tables, registered as views under their names.
SELECT c.state, c.city, count(*) AS sales, count(DISTINCT s.customer_id) AS buyers,
  CAST(sum(s.quantity) AS DECIMAL(20,2)) AS quantity, CAST(sum(s.line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id GROUP BY c.state, c.city
