-- dimension_lookup: reference result over the project tables, registered as views under their names.
WITH ids AS (SELECT id_number, count(*) AS sales FROM sales_rows GROUP BY id_number),
lk AS (SELECT id_number, min(customer_id) AS customer_id FROM stored_customers WHERE id_number IS NOT NULL GROUP BY id_number)
SELECT i.id_number, CAST(CASE WHEN i.id_number IS NULL THEN -3 ELSE coalesce(lk.customer_id, -1) END AS BIGINT) AS customer_id, i.sales
FROM ids i LEFT JOIN lk ON lk.id_number = i.id_number
