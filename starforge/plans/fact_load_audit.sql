-- fact_load_audit: reference result over the project tables, registered as views under their names.
SELECT loaded_at, count(*) AS rows, count(CASE WHEN customer_id < 0 THEN 1 END) AS placeholder_customers,
  count(CASE WHEN product_id < 0 THEN 1 END) AS placeholder_products, count(CASE WHEN line_total IS NULL THEN 1 END) AS missing_line_totals,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products, CAST(sum(line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales GROUP BY loaded_at
