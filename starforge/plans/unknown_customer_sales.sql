-- unknown_customer_sales: reference result over the project tables, registered as views under their names.
SELECT id_number, count(*) AS sales, count(DISTINCT product_name) AS products, count(DISTINCT source_file) AS files
FROM sales_rows WHERE id_number IS NOT NULL AND id_number NOT IN (SELECT id_number FROM stored_customers WHERE id_number IS NOT NULL)
GROUP BY id_number
