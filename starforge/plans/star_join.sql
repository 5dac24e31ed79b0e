-- star_join: reference result over the project tables, registered as views under their names.
SELECT s.product_id, s.customer_id, p.product_name, c.id_number, c.city, c.state, c.age, s.quantity, s.unit_price, s.line_total
FROM stored_sales s JOIN stored_customers c ON s.customer_id = c.customer_id JOIN stored_products p ON s.product_id = p.product_id
