-- max_key: reference result over the project tables, registered as views under their names.
SELECT 'stored_customers' AS table_name, CAST(coalesce(max(CASE WHEN customer_id > 0 THEN customer_id END), 0) AS BIGINT) AS max_key FROM stored_customers
UNION ALL SELECT 'stored_products', CAST(coalesce(max(CASE WHEN product_id > 0 THEN product_id END), 0) AS BIGINT) FROM stored_products
