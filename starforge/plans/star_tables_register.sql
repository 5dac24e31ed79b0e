-- star_tables_register: reference result over the project tables, registered as views under their names.
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM stored_customers) AS row_count,
  'customer_id bigint, security_code string, id_number string, given_name string, first_surname string, second_surname string, city string, state string, age bigint, loaded_at timestamp' AS columns
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM stored_products), 'product_id bigint, product_name string, loaded_at timestamp'
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM stored_sales), 'product_id bigint, customer_id bigint, quantity decimal(10,2), unit_price decimal(16,6), line_total decimal(16,6), loaded_at timestamp'
