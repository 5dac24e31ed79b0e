-- running_new_count: reference result over the project tables, registered as views under their names.
WITH f AS (SELECT DISTINCT s.product_name, CAST(CASE WHEN s.product_name IN (SELECT product_name FROM stored_products) THEN 0 ELSE 1 END AS INTEGER) AS is_new
FROM sales_rows s WHERE s.product_name IS NOT NULL)
SELECT product_name, is_new, CAST(sum(is_new) OVER (ORDER BY product_name COLLATE "binary" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_new FROM f
