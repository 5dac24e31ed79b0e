-- fact_reconciliation: reference result over the project tables, registered as views under their names.
WITH f AS (WITH c AS (SELECT id_number, min(customer_id) AS customer_id FROM stored_customers WHERE id_number IS NOT NULL GROUP BY id_number),
p AS (SELECT product_name, min(product_id) AS product_id FROM stored_products WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT CAST(CASE WHEN s.product_name IS NULL THEN -3 ELSE coalesce(p.product_id, -1) END AS BIGINT) AS product_id,
  CAST(CASE WHEN s.id_number IS NULL THEN -3 ELSE coalesce(c.customer_id, -1) END AS BIGINT) AS customer_id,
  (CASE WHEN regexp_full_match(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS quantity, (CASE WHEN regexp_full_match(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) AS unit_price, (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(s.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(s.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END) AS line_total,
  (SELECT max(received_at) FROM sales_rows) AS loaded_at
FROM sales_rows s LEFT JOIN c ON c.id_number = s.id_number LEFT JOIN p ON p.product_name = s.product_name),
src AS (SELECT CAST(count(*) AS DECIMAL(38,6)) AS rows, CAST(count(CASE WHEN id_number IS NULL THEN 1 END) AS DECIMAL(38,6)) AS mc,
  CAST(count(CASE WHEN product_name IS NULL THEN 1 END) AS DECIMAL(38,6)) AS mp, CAST(sum((CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END)) AS DECIMAL(38,6)) AS q,
  CAST(sum((CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(16,6)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) IS NOT NULL THEN TRY_CAST(TRY_CAST(regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,10)) * TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,9)) AS DECIMAL(16,6)) END)) AS DECIMAL(38,6)) AS t FROM sales_rows),
dst AS (SELECT CAST(count(*) AS DECIMAL(38,6)) AS rows, CAST(count(CASE WHEN customer_id = -3 THEN 1 END) AS DECIMAL(38,6)) AS mc,
  CAST(count(CASE WHEN product_id = -3 THEN 1 END) AS DECIMAL(38,6)) AS mp, CAST(sum(quantity) AS DECIMAL(38,6)) AS q, CAST(sum(line_total) AS DECIMAL(38,6)) AS t FROM f),
u AS (SELECT 'rows' AS "check", src.rows AS source_value, dst.rows AS fact_value FROM src, dst
  UNION ALL SELECT 'missing_customer', src.mc, dst.mc FROM src, dst
  UNION ALL SELECT 'missing_product', src.mp, dst.mp FROM src, dst
  UNION ALL SELECT 'quantity', src.q, dst.q FROM src, dst
  UNION ALL SELECT 'line_total', src.t, dst.t FROM src, dst)
SELECT "check", source_value, fact_value, source_value IS NOT DISTINCT FROM fact_value AS passed FROM u
