-- customer_product_sales: reference result over the project tables, registered as views under their names.
SELECT p.product_name, c.id_number, c.city, c.state, c.age, (c.given_name || ' ' || c.first_surname || ' ' || c.second_surname) AS full_name,
  CAST(sum(s.quantity) AS DECIMAL(20,2)) AS quantity, CAST(sum(s.unit_price) AS DECIMAL(26,6)) AS unit_price,
  CAST(sum(s.line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id JOIN stored_products p ON s.product_id = p.product_id
GROUP BY p.product_name, c.id_number, c.city, c.state, c.age, c.given_name, c.first_surname, c.second_surname
