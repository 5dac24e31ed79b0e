-- join_aggregate_to_dimension: reference result over the project tables, registered as views under their names.
SELECT p.product_id, p.product_name, g.max_line_total
FROM stored_products p JOIN (SELECT product_id, max(line_total) AS max_line_total FROM stored_sales GROUP BY product_id) g ON p.product_id = g.product_id
