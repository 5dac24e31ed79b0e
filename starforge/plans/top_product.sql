-- top_product: reference result over the project tables, registered as views under their names.
WITH m AS (SELECT product_id, max(line_total) AS max_line_total FROM stored_sales WHERE line_total IS NOT NULL GROUP BY product_id),
c AS (SELECT m.* FROM m WHERE product_id IN (SELECT product_id FROM stored_products) ORDER BY max_line_total DESC, product_id LIMIT 1)
SELECT c.product_id, p.product_name, c.max_line_total FROM c JOIN stored_products p ON p.product_id = c.product_id
