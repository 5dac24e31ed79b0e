-- grouped_sums: reference result over the project tables, registered as views under their names.
SELECT product_id, customer_id, count(*) AS sales, CAST(sum(quantity) AS DECIMAL(20,2)) AS quantity,
  CAST(sum(unit_price) AS DECIMAL(26,6)) AS unit_price, CAST(sum(line_total) AS DECIMAL(26,6)) AS line_total
FROM stored_sales GROUP BY product_id, customer_id
