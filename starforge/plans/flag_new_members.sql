-- flag_new_members: reference result over the project tables, registered as views under their names.
SELECT DISTINCT s.product_name, CAST(CASE WHEN s.product_name IN (SELECT product_name FROM stored_products) THEN 0 ELSE 1 END AS INTEGER) AS is_new
FROM sales_rows s WHERE s.product_name IS NOT NULL
