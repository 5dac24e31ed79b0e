-- sentinel_share_report: reference result over the project tables, registered as views under their names.
WITH k AS (SELECT * FROM (VALUES ('customer', -1::BIGINT), ('customer', -2::BIGINT), ('customer', -3::BIGINT), ('product', -1::BIGINT), ('product', -2::BIGINT), ('product', -3::BIGINT)) t(dimension, key)),
n AS (SELECT count(*) AS total FROM stored_sales)
SELECT k.dimension, k.key,
  (SELECT count(*) FROM stored_sales s WHERE (k.dimension = 'customer' AND s.customer_id = k.key) OR (k.dimension = 'product' AND s.product_id = k.key)) AS sales,
  CAST(CASE WHEN (SELECT total FROM n) > 0 THEN (SELECT count(*) FROM stored_sales s WHERE (k.dimension = 'customer' AND s.customer_id = k.key) OR (k.dimension = 'product' AND s.product_id = k.key)) / (SELECT total FROM n) ELSE 0 END AS DOUBLE) AS share
FROM k
