-- referential_integrity_check: reference result over the project tables, registered as views under their names.
SELECT 'customer' AS dimension, customer_id AS key, count(*) AS sales FROM stored_sales
WHERE customer_id NOT IN (SELECT customer_id FROM stored_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'product', product_id, count(*) FROM stored_sales
WHERE product_id NOT IN (SELECT product_id FROM stored_products WHERE product_id IS NOT NULL) GROUP BY product_id
