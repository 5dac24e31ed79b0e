-- sales_subtotals_report: reference result over the project tables, registered as views under their names.
SELECT CAST(3 - bit_count(grouping(c.state, c.city, p.product_name)) AS INTEGER) AS level, c.state, c.city, p.product_name,
  count(*) AS sales, count(DISTINCT s.customer_id) AS buyers, CAST(sum(s.quantity) AS DECIMAL(20,2)) AS quantity, CAST(sum(s.line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id JOIN stored_products p ON s.product_id = p.product_id
GROUP BY ROLLUP (c.state, c.city, p.product_name) HAVING count(*) > 0
