-- grouped_max: reference result over the project tables, registered as views under their names.
SELECT product_id, max(line_total) AS max_line_total, count(*) AS sales FROM stored_sales GROUP BY product_id
