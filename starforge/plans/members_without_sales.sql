-- members_without_sales: reference result over the project tables, registered as views under their names.
SELECT 'customer' AS dimension, customer_id AS key, security_code AS natural_key, loaded_at FROM stored_customers
WHERE customer_id > 0 AND customer_id NOT IN (SELECT customer_id FROM stored_sales)
UNION ALL SELECT 'product', product_id, product_name, loaded_at FROM stored_products
WHERE product_id > 0 AND product_id NOT IN (SELECT product_id FROM stored_sales)
