-- product_dimension_load: reference result over the project tables, registered as views under their names.
WITH pb AS (SELECT DISTINCT product_name FROM sales_rows WHERE product_name IS NOT NULL AND product_name NOT IN ('Sin Información', 'No Aplica', 'Sin Información Fuente')),
pst AS (SELECT * EXCLUDE (srn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY product_id) AS srn FROM stored_products WHERE product_name IS NOT NULL) WHERE srn = 1),
pmx AS (SELECT coalesce(max(CASE WHEN product_id > 0 THEN product_id END), 0) AS mk FROM stored_products),
pfresh AS (SELECT CAST((SELECT mk FROM pmx) + row_number() OVER (ORDER BY product_name COLLATE "binary") AS BIGINT) AS product_id, product_name, (SELECT max(received_at) FROM sales_rows) AS loaded_at
  FROM pb WHERE product_name NOT IN (SELECT product_name FROM pst)),
pmerged AS (SELECT product_id, product_name, loaded_at FROM pst UNION ALL SELECT * FROM pfresh),
pdim AS (SELECT * FROM pmerged UNION ALL SELECT k, label, (SELECT max(received_at) FROM sales_rows) FROM (SELECT * FROM (VALUES (-1::BIGINT, 'Sin Información'), (-2::BIGINT, 'No Aplica'), (-3::BIGINT, 'Sin Información Fuente')) t(k, label)) WHERE k NOT IN (SELECT product_id FROM pst)) SELECT * FROM pdim
