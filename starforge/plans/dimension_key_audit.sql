-- dimension_key_audit: reference result over the project tables, registered as views under their names.
SELECT 'stored_customers' AS table_name, (SELECT count(*) FROM stored_customers) AS members,
  (SELECT count(*) FROM (SELECT customer_id FROM stored_customers GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT security_code FROM stored_customers WHERE security_code IS NOT NULL GROUP BY security_code HAVING count(*) > 1)) AS repeated_natural_keys,
  CAST(3 - (SELECT count(DISTINCT customer_id) FROM stored_customers WHERE customer_id IN (-1, -2, -3)) AS BIGINT) AS missing_placeholders,
  CAST((SELECT coalesce(max(CASE WHEN customer_id > 0 THEN customer_id END), 0) FROM stored_customers) AS BIGINT) AS max_key,
  CAST((SELECT coalesce(max(CASE WHEN customer_id > 0 THEN customer_id END), 0) FROM stored_customers) - (SELECT count(DISTINCT customer_id) FROM stored_customers WHERE customer_id > 0) AS BIGINT) AS gaps
UNION ALL
SELECT 'stored_products' AS table_name, (SELECT count(*) FROM stored_products) AS members,
  (SELECT count(*) FROM (SELECT product_id FROM stored_products GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT product_name FROM stored_products WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) > 1)) AS repeated_natural_keys,
  CAST(3 - (SELECT count(DISTINCT product_id) FROM stored_products WHERE product_id IN (-1, -2, -3)) AS BIGINT) AS missing_placeholders,
  CAST((SELECT coalesce(max(CASE WHEN product_id > 0 THEN product_id END), 0) FROM stored_products) AS BIGINT) AS max_key,
  CAST((SELECT coalesce(max(CASE WHEN product_id > 0 THEN product_id END), 0) FROM stored_products) - (SELECT count(DISTINCT product_id) FROM stored_products WHERE product_id > 0) AS BIGINT) AS gaps
