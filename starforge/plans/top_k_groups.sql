-- top_k_groups: reference result over the project tables, registered as views under their names.
WITH t AS (SELECT product_id, CAST(sum(line_total) AS DECIMAL(26,6)) AS total FROM stored_sales GROUP BY product_id HAVING sum(line_total) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_id) AS INTEGER) AS rank, product_id, total FROM t ORDER BY total DESC, product_id LIMIT 10
